"""Tests for compact windows and repeated-passage removal against pure-Python references."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplecast.llm import postings, stretches
from ripplecast.llm.arrays import lengths_to_offsets, mix
from ripplecast.llm.compact_windows import (
    compact_windows,
    has_min_overlap,
    similar_subsequences,
)
from ripplecast.llm.substrings import PassageSettings, strip_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    random_text,
    make_shingles,
    texts,
    find_exact_duplicate_positions,
    with_conflicting_columns,
    words_of,
)

PASSAGE = random_text(60, "passage")


def removed_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(rows, width):
    tokens = mix(np.array(sum(rows, []), np.int64))
    offsets = lengths_to_offsets(np.array(list(map(len, rows)), np.int64))
    window_counts = Counter()
    for _, doc, left, center, right in compact_windows(
        tokens, offsets, np.uint64([1]), width
    ).T:
        doc_tokens = tokens[offsets[doc] : offsets[doc + 1]]
        assert doc_tokens[center] == doc_tokens[left:right].min()
        spans = (
            (a, b)
            for a in range(left, center + 1)
            for b in range(center + 1, right + 1)
        )
        window_counts.update((doc, a, b) for a, b in spans if b - a >= width)
    assert window_counts == Counter(
        (doc, a, b)
        for doc, row in enumerate(rows)
        for a in range(len(row))
        for b in range(a + width, len(row) + 1)
    )


def test_single_repeated_token_produces_few_windows():
    tokens = np.ones(200_000, np.uint64)
    windows = compact_windows(tokens, np.array([0, len(tokens)]), np.uint64([1]), 46)
    assert windows.shape[1] < 10_000


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=6, max_size=30)
)
def test_sliding_window_similarity_matches_set_jaccard(pairs):
    query, source = zip(*pairs)
    actual = similar_subsequences(mix(np.array(query)), mix(np.array(source)), 6, 50)
    for pos in range(len(query) - 5):
        a = set(query[pos : pos + 6])
        b = set(source[pos : pos + 6])
        ends_match = all(
            query[end] in source[max(end - 5, 0) : end + 6] for end in (pos, pos + 5)
        )
        assert actual[pos] == (2 * len(a & b) >= len(a | b) and ends_match)


def test_min_overlap_requires_intervals_to_share_a_point():
    starts = np.array([0, 3, 5, 6, 20])
    ends = np.array([5, 5, 9, 8, 30])
    assert has_min_overlap(starts, ends, 3).tolist() == [True, True, True, False, False]


def test_removes_repeated_passages_and_preserves_other_content(spark):
    edited = PASSAGE.split()
    long_text = random_text(30_000, "long")
    edited[30] = "changed"
    inserted = [*PASSAGE.split()[:30], "extra", *PASSAGE.split()[30:]]
    rows = [
        (1, f"{random_text(80, 1)} {PASSAGE} {random_text(80, 2)}"),
        (2, f"Before it é\n{PASSAGE.upper()}\n\tafter  it "),
        (3, f"start {' '.join(edited)} finish"),
        (
            4,
            f"{random_text(20, 3)} {' '.join(PASSAGE.split()[:49])} {random_text(20, 4)}",
        ),
        (5, PASSAGE),
        (5, PASSAGE),
        (6, None),
        (7, ""),
        (8, f"{random_text(70, 5)} {random_text(70, 5)}"),
        (8, f"{random_text(70, 5)} the same id"),
        (9, long_text),
        (10, f"{long_text} tail"),
        (11, "spam " * 3000),
        (12, "first " + "spam " * 200 + "last"),
        (13, f"open {' '.join(inserted)} close"),
        (None, f"{PASSAGE} nameless"),
    ]
    stripped = strip_repeated_passages(
        with_conflicting_columns(texts(spark, rows), "passages")
    ).collect()
    changed = {
        2: "Before it é\nafter  it ",
        3: "start finish",
        5: "",
        10: "tail",
        12: "first last",
    }
    changed |= {13: "open close", None: "nameless"}
    assert Counter((row.doc_id, row.text) for row in stripped) == Counter(
        (doc_id, changed.get(doc_id, text)) for doc_id, text in rows
    )
    by_id = {row.doc_id: row for row in stripped}
    assert (by_id[2].n_removed_words, by_id[2].passages) == (60, [(3, 63, 1)])
    assert (by_id[6].n_removed_words, by_id[6].passages) == (0, [])
    assert_conflicting_columns_preserved(stripped)


def test_removes_exact_duplicates_and_keeps_dissimilar_text_in_shared_fragment_corpus(
    spark, monkeypatch, configure
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(postings, "POSTINGS_PER_SALT", 10)
    monkeypatch.setattr(postings, "_DOCUMENT_STRIDE", 1)
    monkeypatch.setattr(postings, "_POSTING_STRIDE", 1)
    rng = random.Random(3)
    fragments = [
        " ".join(random_words(rng.randrange(5, 14), seed)) for seed in range(9)
    ]
    rows = [(doc_id, " ".join(rng.sample(fragments, 5))) for doc_id in range(90)]
    custom_settings = PassageSettings(min_words=20, shingle_words=3)
    stripped = strip_repeated_passages(
        texts(spark, rows).repartition(3), custom_settings
    ).collect()

    required = find_exact_duplicate_positions(rows, 20)
    allowed = {}
    seen = set()
    for doc_id, text in rows:
        words = words_of(text)
        windows = [
            frozenset(make_shingles(words[i : i + 20], 3))
            for i in range(len(words) - 19)
        ]
        is_similar = [
            any(4 * len(a & b) >= 3 * len(a | b) for b in seen) for a in windows
        ]
        allowed[doc_id] = {
            i + offset for i in np.flatnonzero(is_similar) for offset in range(20)
        }
        seen.update(windows)
    assert sum(map(len, required.values())) > 1000
    for row in stripped:
        assert required[row.doc_id] <= removed_positions(row) <= allowed[row.doc_id]


def find_near_duplicate_positions(rows):
    """Return the word positions that must and may be removed per document, by brute force.

    A window may be removed if it is similar to one in an earlier document. It must be
    removed if that window also contains its first and last shingles.
    """
    required, allowed, seen = {}, {}, set()
    for doc_id, text in sorted(rows):
        words = words_of(text)
        windows = [
            frozenset(make_shingles(words[i : i + 50])) for i in range(len(words) - 49)
        ]
        required[doc_id], allowed[doc_id] = set(), set()
        for i, a in enumerate(windows):
            end_shingles = {tuple(words[i : i + 5]), tuple(words[i + 45 : i + 50])}
            for b in seen:
                if not a.isdisjoint(b) and 4 * len(a & b) >= 3 * len(a | b):
                    allowed[doc_id].update(range(i, i + 50))
                    required[doc_id].update(
                        range(i, i + 50) if end_shingles <= b else ()
                    )
        seen.update(windows)
    return required, allowed


def test_removes_near_duplicate_passages_despite_earlier_partial_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "_SOURCES_PER_ROW", 2)
    rows = []
    for trial in range(18):
        # Synthetic data: a passage, its excerpts, a dissimilar version and a near duplicate.
        words = random_words(60, f"quoted {trial}")
        excerpts = [words[:30], words[15:45], words[30:]]
        dissimilar = [
            f"other{i}" if i in (20, 27, 34) else word for i, word in enumerate(words)
        ]
        edit = [["changed"], [], ["extra", words[30]]][trial % 3]
        for part in [*excerpts, dissimilar, words, [*words[:30], *edit, *words[31:]]]:
            padding = 30 if part in excerpts else 3
            before, after = (
                random_text(padding, f"{side} {len(rows)}")
                for side in ("before", "after")
            )
            rows.append((len(rows), " ".join([before, *part, after])))
    stripped = strip_repeated_passages(texts(spark, rows).repartition(3)).collect()

    required, allowed = find_near_duplicate_positions(rows)
    assert sum(map(bool, required.values())) >= 12
    for row in stripped:
        assert required[row.doc_id] <= removed_positions(row) <= allowed[row.doc_id]
        expected_sources = [row.doc_id - 1] if row.doc_id % 6 == 5 else []
        assert [passage.source_id for passage in row.passages] == expected_sources


def test_empty_input_returns_no_rows(spark):
    assert strip_repeated_passages(texts(spark, [])).collect() == []
