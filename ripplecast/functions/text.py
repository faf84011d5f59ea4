"""Extract signals and character n-grams from post text. Null text is treated as empty."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
)


class SignalPattern(NamedTuple):
    """Pattern for a text signal: a literal prefix, then an optional regex and literal suffix."""

    start: str
    rest: str = ""
    end: str = ""


# Non-overlapping patterns for each text signal. \p{Nd} matches any Unicode digit, including
# full-width digits. The three Chinese words mean "stocks", "personal finance" and "red envelope".
SIGNALS = {
    "digit": [SignalPattern("", r"\p{Nd}")],
    "url": [
        SignalPattern("http://"),
        SignalPattern("https://"),
        SignalPattern("t.cn/"),
    ],
    "mention": [SignalPattern("@")],
    "hashtag": [SignalPattern("#")],
    "bracket_emoji": [SignalPattern("[", r"[^\]]++", "]")],
    "exclam": [SignalPattern("!"), SignalPattern("！")],
    "question": [SignalPattern("?"), SignalPattern("？")],
    "stock_tag": [
        SignalPattern("sz", r"\p{Nd}"),
        SignalPattern("sh", r"\p{Nd}"),
        SignalPattern("股票"),
        SignalPattern("理财"),
        SignalPattern("红包"),
    ],
}
FLAGGED_SIGNALS = ["url", "mention", "hashtag"]

GRAM_LENGTHS = (2, 3)
WHITE_SPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]{2,}"


def text_or_empty(text_col: Column | str = "content") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text_col, lit(""))


def signal_count(signal: str, text_col: str = "content") -> Column:
    """Count non-overlapping, case-sensitive occurrences of a signal in ``text_col``."""
    text_sql = f"coalesce(`{text_col}`, '')"
    return expr(
        " + ".join(
            _count_occurrences_sql(pattern, text_sql) for pattern in SIGNALS[signal]
        )
    )


def text_counts(text_col: str = "content") -> dict[str, Column]:
    """Return the text length in code points and each signal's count, keyed by column name."""
    counts = {f"{signal}_count": signal_count(signal, text_col) for signal in SIGNALS}
    return {"content_len": F.length(text_or_empty(text_col)), **counts}


def text_flags() -> dict[str, Column]:
    """Return 0/1 flags for URLs, mentions and hashtags from the :func:`text_counts` columns."""
    return {
        f"contains_{signal}": expr(f"int({signal}_count > 0)")
        for signal in FLAGGED_SIGNALS
    }


def char_ngrams(text_col: Column | str = "content") -> Column:
    """Return all overlapping bigrams and trigrams of code points as an unordered array.

    Runs of two or more whitespace characters are first collapsed to one space. Splitting the text
    into consecutive chunks once per offset takes linear time; calling ``substring`` at every
    position would be quadratic because it scans the UTF-8 string from the start.
    """
    text_col = regexp_replace(text_or_empty(text_col), WHITE_SPACE_RUN, " ")
    ngram_arrays = [
        regexp_extract_all(
            substr(text_col, lit(offset + 1)), lit("(?s)" + "." * length), 0
        )
        for length in GRAM_LENGTHS
        for offset in range(length)
    ]
    return concat(*ngram_arrays)


def _count_occurrences_sql(pattern: SignalPattern, text_sql: str) -> str:
    """Build SQL that counts matches. Byte-level literal matching avoids a regex for most texts."""
    if pattern.rest:
        # Trim after the last suffix, or each later prefix would scan to the end without matching.
        tail_length = f"length(substring_index({text_sql}, '{pattern.end}', -1))"
        search_text = (
            f"left({text_sql}, length({text_sql}) - {tail_length})"
            if pattern.end
            else text_sql
        )
        match_count = rf"regexp_count({search_text}, r'\Q{pattern.start}\E{pattern.rest}\Q{pattern.end}\E')"
        return f"if(contains({text_sql}, '{pattern.start}'), {match_count}, 0)"
    replacement = " " * (len(pattern.start.encode()) - 1)
    replaced_text = f"replace({text_sql}, '{pattern.start}', '{replacement}')"
    return f"(octet_length({text_sql}) - octet_length({replaced_text}))"
