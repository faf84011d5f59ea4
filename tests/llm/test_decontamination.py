"""Tests for benchmark decontamination. All questions are synthetic."""

from collections import Counter

import pytest

from ripplecast.llm.decontamination import drop_contaminated, flag_contamination
from ripplecast.llm.templates import LITERAL, NAME, NUMBER, UNIT, canonicalize
from ripplecast.storage import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    to_arrow_strings,
    texts,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "At dawn {0} walks {3} {5} to the market while {1} rides {4} {6} to the harbour. "
    "How much further than {2} does the rider travel before lunch?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", 3, 12, "miles", "miles"
)
SHORT_QUESTION = "Which gas makes bread rise?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "Too short"),
]
BENCHMARK_ITEMS += [
    (None, random_text(20, "nameless")),
    (7, "1 km 2 km 3 km 4 km 5 km 6 km 7 km 8 km"),
]

CONTAMINATED_DOCS = {
    10: f"Some Words {ORIGINAL_QUESTION} More",
    11: QUESTION_TEMPLATE.format(
        "Mary Jane", "Émile", "Mary Jane", "4.5", "twenty", "km", "km"
    ),
    12: ORIGINAL_QUESTION.upper().replace(" ", " \n"),
    13: f"{random_text(60_000, 'long')} {ORIGINAL_QUESTION}",
    14: f"Quiz: {SHORT_QUESTION} And also {ORIGINAL_QUESTION}",
    15: ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("How")],
    16: random_text(20, "nameless"),
    None: SHORT_QUESTION.lower(),
}
CLEAN_DOCS = [
    (20, QUESTION_TEMPLATE.format("Carl", "Dora", "Dora", 3, 12, "miles", "miles")),
    (21, QUESTION_TEMPLATE.format("Carl", "Dora", "Carl", 3, 12, "miles", "hours")),
    (22, "How much further than Alice does the rider go on a Sunday?"),
    (23, "Too short"),
    (24, "9 kg 8 kg 7 kg 6 kg 5 kg 4 kg 3 kg 2 kg"),
    (25, None),
    (26, ""),
    (27, random_text(200, 0)),
    (27, random_text(200, 0)),
]


@pytest.fixture(scope="module")
def tables(spark):
    docs = with_conflicting_columns(
        texts(
            spark,
            [*CONTAMINATED_DOCS.items(), (10, CONTAMINATED_DOCS[10]), *CLEAN_DOCS],
        ),
        "item_id",
    )
    return docs, with_conflicting_columns(
        create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


def test_numbers_units_and_names_become_typed_slots():
    with_names, without_names = canonicalize(
        to_arrow_strings("Then Mary Jane ran 1,000.5 km", None, "Bob", "Tom")
    )
    assert with_names.kinds.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        NAME,
        NAME,
    ]
    assert with_names.bounds.tolist() == [0, 5, 5, 6, 7]
    assert without_names.kinds.tolist() == [
        *[LITERAL] * 4,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
    ]


def test_flags_template_matches_only_when_substitutions_are_consistent(tables):
    rows = flag_contamination(*tables).collect()
    assert Counter(row.doc_id for row in rows if row.contaminated) == Counter(
        [*CONTAMINATED_DOCS, 10]
    )
    matches = {
        row.doc_id: (row.n_items, row.item_id, row.matched_tokens) for row in rows
    }
    assert matches[10] == matches[11] == matches[12] == (1, 1, 28)
    assert (matches[14], matches[15], matches[16]) == (
        (2, 1, 28),
        (1, 1, 17),
        (1, None, 20),
    )
    assert matches[25] == (0, None, None)
    assert {row.doc_id: row.changed_slots for row in rows if row.changed_slots} == {
        11: 7
    }
    assert_conflicting_columns_preserved(rows)


def test_drop_contaminated_preserves_clean_rows_with_adaptive_broadcast_disabled(
    tables, configure
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    clean_docs = drop_contaminated(*tables)
    assert clean_docs.columns == tables[0].columns
    assert Counter((row.doc_id, row.text) for row in clean_docs.collect()) == Counter(
        CLEAN_DOCS
    )


def test_mostly_numeric_items_match_only_with_identical_numbers(spark):
    arithmetic_item = "Compute 12 + 7 * 3 - 4 / 2 + 9 * 5 - 1"
    sorting_item = "Sort these numbers: 41, 7, 93, 18, 5, 62, 30, 84, 2, 77, 56, 19"
    benchmark = create_local_df(
        spark, [(1, arithmetic_item), (2, sorting_item)], "item_id long, text string"
    )
    rows = [
        (1, f"{random_text(30, 1)} {arithmetic_item} {random_text(30, 2)}"),
        (2, sorting_item.upper()),
        (3, "Compute 13 + 8 * 4 - 5 / 3 + 1 * 6 - 2"),
        (4, "Sort these numbers: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12"),
    ]
    flagged = flag_contamination(texts(spark, rows), benchmark).collect()
    matches = {
        row.doc_id: (row.item_id, row.matched_tokens)
        for row in flagged
        if row.contaminated
    }
    assert matches == {1: (1, 9), 2: (2, 15)}


def test_empty_tables(tables):
    docs, benchmark = tables
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
