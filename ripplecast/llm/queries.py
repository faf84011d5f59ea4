"""Predefined corpus queries. Each takes a session and a directory of the standard Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.llm.decontamination import flag_contamination
from ripplecast.llm.frames import in_fold, read_corpus_table
from ripplecast.llm.jaccard import cluster_near_duplicates
from ripplecast.llm.language_model import fit_language_model, score_documents
from ripplecast.llm.licenses import scan_licenses
from ripplecast.llm.mixing import mix_corpus
from ripplecast.llm.substrings import strip_repeated_passages
from ripplecast.llm.toxicity import fit_toxicity, score_toxicity
from ripplecast.skew import ensure_min_parallelism


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and text of each notice."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a rebalanced corpus."""
    mixed_df = mix_corpus(_read_documents(spark, data_dir))
    return mixed_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, returning the cleaned text and the removals."""
    deduped_df = strip_repeated_passages(_read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_removed_words", "passages", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different template values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contamination(docs, benchmark).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out one of five folds from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(1))
    return score_documents(
        docs, fit_language_model(docs, ~docs.held_out), ["doc_id", "held_out"]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus_table(spark, data_dir, "documents"))
