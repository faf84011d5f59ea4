"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from ripplecast.llm.frames import CORPUS_SCHEMAS, settle
from ripplecast.storage import create_local_df
from tests.llm.corpus import documents, random_text, with_conflicting_columns

PASSAGE = random_text(60, "passage")
ITEM = random_text(25, "item")
ROWS = [
    *((doc_id, random_text(80, doc_id)) for doc_id in range(60)),
    *((doc_id, f"{random_text(80, doc_id)} you idiot") for doc_id in range(60, 70)),
    (70, random_text(80, 0)),
    (71, random_text(80, 1) + " almost"),
    (72, f"{random_text(200, 72)} {PASSAGE}"),
    (73, f"{PASSAGE} {random_text(200, 73)}"),
    (74, PASSAGE),
    (75, f"{random_text(40, 75)} {ITEM}"),
    (76, None),
    (77, ""),
    (None, "no id"),
    (78, random_text(20_000, 78)),
    (78, random_text(20_000, 78)),
]


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, data in {"labels": labels, "benchmark": benchmark_items}.items():
        create_local_df(spark, data, CORPUS_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    labels = [(doc_id, 1, int(doc_id >= 60)) for doc_id in range(10, 68)]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), ROWS, labels, [(1, ITEM)]
    )
    docs = documents(spark, ROWS)
    rows_by_stage = {"input": docs.collect()}
    for name, run_stage in corpus_pipeline.PIPELINE_STAGES:
        docs = settle(
            run_stage(
                spark,
                with_conflicting_columns(docs, "score", "passages", "selected"),
                data_dir,
            )
        )
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("before", "after", "dropped"),
    [
        ("input", "toxicity", range(60, 70)),
        ("toxicity", "jaccard_join", [70, 71, 78]),
        ("jaccard_join", "substring_dedup", [74]),
        ("substring_dedup", "decontamination", [75]),
    ],
)
def test_each_filter_drops_exactly_the_expected_rows(results, before, after, dropped):
    ids = [Counter(row.doc_id for row in results[name]) for name in (before, after)]
    assert ids[0] == ids[1] + Counter(dropped)
    assert list(results[after][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_repeated_passage_is_removed_only_from_later_document(results):
    (changed,) = set(results["decontamination"]) - set(results["input"])
    assert (changed.doc_id, changed.text) == (73, random_text(200, 73))
    assert changed.n_chars == len(changed.text)


def test_mixing_samples_from_decontaminated_rows(results):
    sampled = {row[:5] for row in results["mixing"]}
    assert sampled and sampled <= {tuple(row) for row in results["decontamination"]}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
