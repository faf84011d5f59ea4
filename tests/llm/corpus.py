"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

from ripplecast.llm.frames import CORPUS_SCHEMAS
from ripplecast.storage import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "key value row doc label lot count size record word start".split()
_ASCII_LOWER = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}


def random_words(num_words, seed, vocabulary=50_000):
    """Generate a list of random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdkprtuxyz")
    return [
        f"q{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def random_text(num_words, seed):
    """Generate a string of space-separated random words."""
    return " ".join(random_words(num_words, seed))


def words_of(text):
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))


def make_shingles(words, width=5):
    """Return the set of ``width``-word shingles; a shorter non-empty input is a single shingle."""
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_exact_duplicate_positions(rows, ngram_size):
    """Return each document's word positions covered by an n-gram seen in an earlier document."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions[doc_id] = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return duplicate_positions


def to_arrow_strings(*values):
    """Build an Arrow string array from the given values."""
    return pa.array(values, pa.string())


def texts(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs; every fifth has null metadata."""
    doc_rows = [
        (
            (doc_id, text, None, None, None)
            if i % 5 == 4
            else (doc_id, text, ["en", "fr"][i % 2], f"site{i % 3}", len(text or ""))
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_local_df(spark, doc_rows, CORPUS_SCHEMAS["documents"])


def with_conflicting_columns(df, *extra_cols):
    """Add columns whose names may conflict with an operator's, each set to its own name."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b", *extra_cols]
        ),
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )
