"""Normalize texts into templates by replacing numbers, units and names with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripplecast.llm.arrays import KeyIndex, row_sums, find_run_offsets
from ripplecast.llm.words import ALPHANUMERIC, Words, hash_terms, split_words

LITERAL, NUMBER, UNIT, NAME = range(4)

_NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, weight, volume, time, currency and proportion. Plurals in -s are added below.
_UNITS = """
    mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet ft yard
    mile mph kph mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml milliliter liter
    litre cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
    peso percent degree
""".split()

# Words that often start a sentence and are not names, even when capitalized.
_NAME_STOPWORDS = """
    a after all an and answer are as at before but by calculate can compute did do does each every
    find for from given he her his how i if in is it its let my no not now of on or our she so
    suppose that the their then there these they this to was we what when where which while who
    why with you your
""".split()

_TERM_KINDS = {
    **dict.fromkeys(_NUMBER_WORDS, NUMBER),
    **dict.fromkeys([*_UNITS, *(f"{unit}s" for unit in _UNITS)], UNIT),
    **dict.fromkeys(_NAME_STOPWORDS, LITERAL),
}
_TERM_INDEX = KeyIndex(hash_terms(_TERM_KINDS))
_INDEXED_TERM_KINDS = np.array([*_TERM_KINDS.values(), LITERAL], np.uint8)

# Non-ASCII spaces, quotes, dashes and currency signs, which must be treated as word separators.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{20cf}\x{3000}-\x{303f}]"


class Templates(NamedTuple):
    """A batch of templates: each token's comparison key, kind and original-value hash."""

    tokens: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def canonicalize(texts: pa.Array) -> tuple[Templates, Templates]:
    """Return two templates for each text, both ignoring case and punctuation.

    The first treats capitalized words as names. The second does not, so it still matches a text
    whose case was changed. Adjacent parts of a number or name collapse into one placeholder.
    """
    words = split_words(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "), ALPHANUMERIC
    )
    hashes = words.hashes()
    term_idx = _TERM_INDEX.find(hashes)
    first_byte = words.bytes[words.starts]
    second_byte = words.bytes[words.starts + 1]
    kinds = _INDEXED_TERM_KINDS[term_idx]
    kinds[(first_byte >= ord("0")) & (first_byte <= ord("9"))] = NUMBER
    # In UTF-8 the accented capitals of Latin-1 are C3 80 to C3 9E.
    is_capitalized = (first_byte >= ord("A")) & (first_byte <= ord("Z")) | (
        first_byte == 0xC3
    ) & (second_byte <= 0x9E)
    kinds_with_names = np.where(is_capitalized & (term_idx < 0), np.uint8(NAME), kinds)
    return _fill_slots(words, hashes, kinds_with_names), _fill_slots(
        words, hashes, kinds
    )


def _fill_slots(words: Words, hashes: np.ndarray, kinds: np.ndarray) -> Templates:
    slots = np.flatnonzero(kinds)
    is_adjacent = words.starts[slots[1:]] - words.ends[slots[:-1]] == 1
    segment_ids = np.cumsum(np.append(False, ~is_adjacent))[: len(slots)]
    runs = find_run_offsets(
        segment_ids, kinds[slots], words.bounds.searchsorted(slots, "right")
    )
    slot_starts = slots[runs[:-1]]
    tokens = hashes.copy()
    values = hashes.copy()
    keep_mask = kinds == LITERAL
    tokens[slot_starts], values[slot_starts], keep_mask[slot_starts] = (
        kinds[slot_starts],
        row_sums(hashes[slots], runs),
        True,
    )
    token_idx = np.flatnonzero(keep_mask)
    return Templates(
        tokens[token_idx],
        kinds[token_idx],
        values[token_idx],
        token_idx.searchsorted(words.bounds),
    )
