"""Tests for multiset fingerprints: equality, similarity and incremental updates."""

import pytest

from ripplecast.llm.fingerprints import (
    apply_edits,
    fingerprint,
    fingerprint_documents,
    estimate_cosine_similarity,
    sum_fingerprints,
)
from ripplecast.storage import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    texts,
    with_conflicting_columns,
)


def lines(numbers):
    return "\n".join(f"paragraph {number} é" for number in numbers)


def collect_fingerprints(spark, *values):
    docs = fingerprint_documents(texts(spark, enumerate(values)))
    return [row.fingerprint for row in docs.collect()]


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates_or_content(spark):
    fingerprints = collect_fingerprints(
        spark, "a\nb", "b\r\n\na\n", "a\nb\nb", "a\nB", "a b", None, ""
    )
    assert fingerprints[0] == fingerprints[1] and fingerprints[5] == fingerprints[6]
    assert len(set(fingerprints)) == 5


def test_fingerprint_includes_last_paragraph_of_long_document(spark):
    numbers = range(40_000)
    fingerprints = collect_fingerprints(
        spark, lines(numbers), lines(reversed(numbers)), lines(numbers[:-1])
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (lines(range(100)), lines(range(shift, shift + 100)))
        for shift in (0, 25, 50, 100)
    ]
    df = create_local_df(spark, [*pairs, (None, ""), ("", "a")], "a string, b string")
    similarities = [
        row[0]
        for row in df.select(
            estimate_cosine_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert similarities[1:4] == pytest.approx([0.75, 0.5, 0], abs=0.15)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0)


def test_cosine_similarity_detects_overlap_within_edited_paragraph(spark):
    prefix, suffix, unrelated = (random_text(200, seed) for seed in range(3))
    edits = [f"{prefix} changed {suffix}", f"{prefix} {unrelated}", unrelated, " \t"]
    df = create_local_df(
        spark, [(f"{prefix} {suffix}", edit) for edit in edits], "a string, b string"
    )
    similarities = [
        row[0]
        for row in df.select(
            estimate_cosine_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert 0.95 < similarities[0] < 1
    assert similarities[1:] == pytest.approx([0.5, 0, 0], abs=0.15)


def test_apply_edits_matches_full_recomputation(spark):
    rows = [(1, "a\nb\nc"), (2, "a"), (3, None), (4, "x"), (4, "x"), (None, "y")]
    stored = fingerprint_documents(
        with_conflicting_columns(texts(spark, rows), "fingerprint")
    ).drop("text")
    edits = [
        (1, "d\ne", "b"),
        (1, None, "e"),
        (2, None, "a"),
        (None, "z", None),
        (9, "z", None),
    ]
    edits += [(3, "n", None)] * 2
    edits = create_local_df(
        spark, edits, "doc_id long, inserted string, deleted string"
    )
    updated = apply_edits(stored, edits).orderBy("doc_id").collect()
    expected = collect_fingerprints(spark, "y", "a\nc\nd", "", "n\nn", "x", "x")
    assert [row.fingerprint for row in updated] == expected
    assert_conflicting_columns_preserved(updated)


def test_sum_fingerprints_matches_fingerprint_of_concatenated_paragraphs(spark):
    rows = [(1, lines([i])) for i in range(300)] + [(None, "a"), (None, "b"), (2, None)]
    partial_fingerprints = fingerprint_documents(texts(spark, rows).repartition(5))
    expected = dict(
        zip([1, None, 2], collect_fingerprints(spark, lines(range(300)), "a\nb", ""))
    )
    assert (
        dict(sum_fingerprints(partial_fingerprints, ["doc_id"]).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sum_fingerprints(fingerprint_documents(texts(spark, [])), ["doc_id"]).collect()
        == []
    )
