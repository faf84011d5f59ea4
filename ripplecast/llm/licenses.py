"""License detection using conditional compression.

A block of text that restates a license compresses better with that license's text as the
compression dictionary. The text around each cue word is compressed with every template as a raw
Zstandard dictionary, the templates are ranked by bytes saved, and the top candidates are diffed
against the block word by word. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf

from ripplecast.llm.license_templates import (
    LICENSE_CUE_PATTERN,
    DECISIVE_WORDS,
    NEGATION_WORDS,
    TEMPLATES,
)

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "verdict": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bytes_saved": pa.int32(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)
_FINDINGS_DDL = (
    "array<struct<license string, verdict string, start int, end int, bytes_saved int, "
    "missing_words array<string>, added_words array<string>>>"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
# These settings skip entropy coding of literals, whose noise would mask a short notice's savings.
_COMPRESSION = {"strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 5}
# Zstandard skips the last bytes of its input and stores barely compressible blocks uncompressed.
_PADDING = bytes(64)
# Long runs of cues are split into overlapping blocks of this many margins.
_MARGINS_PER_BLOCK = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_CUE_PATTERN,
    top_k: int = 5,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Scan each full ``text`` and add or replace the ``findings`` and ``licenses`` columns.

    ``templates`` are (license, text) pairs whose text must match the regex ``cues``. Each block is
    diffed against the ``top_k`` templates that compress it best, ignoring case and punctuation.

    ``findings`` lists each notice whose word similarity to a template is at least
    ``min_agreement``, with its code point offsets, bytes saved, differing words and a verdict:
    ``exact``, ``variant``, or ``altered`` if a number or a decisive word such as "not" differs.
    ``licenses`` holds the sorted, distinct license names of the findings that are not altered.

    Null and empty texts get empty lists. All rows are kept, including duplicates. Ties between
    templates are broken by compression rank, then by template order.
    """
    if unmatched := [
        name for name, template in templates if not re.search(cues, template, re.I)
    ]:
        raise ValueError(f"No cue would lead to the templates of {unmatched}")

    @arrow_udf(_FINDINGS_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, cues, top_k, min_agreement)
        for texts in batches:
            cue_mask = pc.match_substring_regex(texts, scanner.cues.pattern).to_pylist()
            findings = [
                scanner.scan(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ]
            yield pa.array(findings, pa.list_(_FINDING_TYPE))

    confirmed = F.filter("findings", lambda finding: finding["verdict"] != "altered")
    scanned = docs.withColumn("findings", scan("text"))
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(confirmed["license"]))
    )


class _TemplateDiff(NamedTuple):
    """A word-level diff between a template and words ``first`` through ``last`` of a block."""

    first: int
    last: int
    shared: int
    missing: list[str]
    added: list[str]

    @property
    def differences(self) -> list[str]:
        return self.missing + self.added

    @property
    def agreement(self) -> float:
        return 2 * self.shared / (2 * self.shared + len(self.differences))

    @property
    def verdict(self) -> str:
        if any(
            word in DECISIVE_WORDS or word[0].isdigit() for word in self.differences
        ):
            return "altered"
        return "variant" if self.differences else "exact"


class _LicenseScanner:
    """A license scanner with one compressor per template, built once and reused within a task."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cues: str,
        top_k: int,
        min_agreement: float,
    ):
        self.cues = re.compile(f"(?i){cues}")
        self._winners = top_k
        self._min_agreement = min_agreement
        self._names = [name for name, _ in templates]
        self._wordings = [_WORD.findall(template.lower()) for _, template in templates]
        self._margin = 3 * max(len(template) for _, template in templates) // 2
        self._plain = _build_compressor([])
        self._primed = [_build_compressor(words) for words in self._wordings]
        pairs = zip(self._wordings, self._primed)
        self._best_case = [
            max(*self._savings(words, [compressor]), 1) for words, compressor in pairs
        ]

    def scan(self, text: str) -> list[dict]:
        """Return the notices in ``text`` in order. On overlap, keep the earliest, then longest."""
        findings = [
            finding
            for block in self._blocks(text)
            for finding in self._notices(text, *block)
        ]
        non_overlapping = []
        for finding in sorted(
            findings, key=lambda finding: (finding["start"], -finding["end"])
        ):
            if not non_overlapping or finding["start"] >= non_overlapping[-1]["end"]:
                non_overlapping.append(finding)
        return non_overlapping

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        start = end = None
        for cue in self.cues.finditer(text):
            window_start = max(cue.start() - self._margin, 0)
            if start is None:
                start = window_start
            elif window_start > end or end - start > _MARGINS_PER_BLOCK * self._margin:
                yield start, end
                start = window_start
            end = cue.end() + self._margin
        if start is not None:
            yield start, end

    def _notices(self, text: str, start: int, end: int) -> Iterator[dict]:
        """Yield the best-matching notice in a block, then recurse on the text on either side."""
        if not self.cues.search(text, start, end):
            return
        word_matches = list(_WORD.finditer(text, start, end))
        words = [match[0].lower() for match in word_matches]
        candidates = [
            (
                _diff_template(self._wordings[template_idx], words),
                template_idx,
                bytes_saved,
            )
            for template_idx, bytes_saved in self._rank(words)
        ]
        accepted = [
            entry for entry in candidates if entry[0].agreement >= self._min_agreement
        ]
        if not accepted:
            return
        best, template_idx, bytes_saved = max(
            accepted, key=lambda entry: entry[0].shared - len(entry[0].differences)
        )
        notice_start = word_matches[best.first].start()
        notice_end = word_matches[best.last].end()
        values = (
            self._names[template_idx],
            best.verdict,
            notice_start,
            notice_end,
            bytes_saved,
            best.missing,
            best.added,
        )
        yield dict(zip(_FINDING_TYPE.names, values))
        yield from self._notices(text, start, notice_start)
        yield from self._notices(text, notice_end, end)

    def _rank(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (index, bytes saved) for the top templates by savings relative to their best case.

        Ranking by absolute savings would favour long templates, which match a few bytes of any text.
        """
        savings = self._savings(words, self._primed)
        ranked = sorted(
            enumerate(savings), key=lambda entry: -entry[1] / self._best_case[entry[0]]
        )
        return [(idx, saved) for idx, saved in ranked[: self._winners] if saved > 0]

    def _savings(
        self, words: list[str], compressors: list[zstandard.ZstdCompressor]
    ) -> list[int]:
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in compressors
        ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _build_compressor(words: list[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(words), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _diff_template(template_words: list[str], words: list[str]) -> _TemplateDiff:
    """Align a template with a block at their longest common run and return the word-level diff."""
    anchor = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).find_longest_match()
    margin = 2 + len(template_words) // 4
    offset = max(anchor.b - anchor.a - margin, 0)
    window = words[offset : anchor.b - anchor.a + len(template_words) + margin]
    runs = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()
    matched_in_template = {run.a + i for run in runs for i in range(run.size)}
    matched_in_block = {offset + run.b + i for run in runs for i in range(run.size)}
    first = min(matched_in_block, default=0)
    last = max(matched_in_block, default=-1)
    missing = [
        word for i, word in enumerate(template_words) if i not in matched_in_template
    ]
    added = [
        word for word in words[max(first - 3, 0) : first] if word in NEGATION_WORDS
    ]
    added += [words[i] for i in range(first, last + 1) if i not in matched_in_block]
    return _TemplateDiff(first, last, len(matched_in_block), missing, added)
