"""Linear-time extraction of the visible text, title and links of an HTML page."""

import html
import re
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCKS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|"
    "main|nav|ol|p|pre|section|table|td|th|tr|ul"
)
# Tag patterns never scan past the next "<", so an unclosed tag cannot make the search quadratic.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?=[\s>])[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCKS})(?=[\s/>]){_ATTRIBUTES}>", re.I)
_ANY_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}>")
_LINK = re.compile(
    r"""<a(?=\s)[^<>]*?\shref\s*+=\s*+(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>]++))""", re.I
)


class ParsedPage(NamedTuple):
    """The visible text, title and outgoing links of a page."""

    text: str
    title: str | None
    links: list[str]


def parse_html(markup: str) -> ParsedPage:
    """Parse a page, stripping comments, scripts, styles and tags, with one line per block element."""
    parts = _HIDDEN_CONTENT.split(markup)
    hidden = zip(parts[1::3], parts[2::3])
    title = next(
        (_plain(body) for tag, body in hidden if tag and tag.lower() == "title"), None
    )
    visible = "".join(parts[::3])
    lines = (
        _plain(_ANY_TAG.sub("", block)) for block in _BLOCK_TAG.split(visible) if block
    )
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(visible)]
    return ParsedPage("\n".join(filter(None, lines)), title, links)


def _plain(text: str) -> str:
    return " ".join(html.unescape(text).split())
