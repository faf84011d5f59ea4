"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last return the document schema. Stage outputs are materialized as Parquet in shared
storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ripplecast.llm.decontamination import drop_contaminated
from ripplecast.llm.frames import read_corpus_table, settle
from ripplecast.llm.jaccard import drop_near_duplicates
from ripplecast.llm.mixing import mix_corpus
from ripplecast.llm.substrings import strip_repeated_passages
from ripplecast.llm.toxicity import fit_toxicity, score_toxicity
from ripplecast.skew import ensure_min_parallelism

# Every stage ignores extra columns and returns an empty result for empty input.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier fit on the labels. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("predicted = 0").select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to its first document. Keep all texts without words."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified rows. Other rows, including null texts, are unchanged.
    """
    stripped_df = strip_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed_words") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    retained_df = stripped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return retained_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    Adds ``n_tokens``, ``topic`` and ``probability`` to each sampled document. A null source or
    language is its own category, and duplicate rows get the same sampling decision.
    """
    return mix_corpus(docs.select(DOCUMENT_COLUMNS)).filter("selected").drop("selected")


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = settle(stage_fn(spark, ensure_min_parallelism(docs), sf_dir))
    return docs
