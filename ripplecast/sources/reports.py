"""Read and write a run's validation report as a single UTF-8 JSON object."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ripplecast.storage import Storage

REPORT_SCHEMA = """
    train_rows bigint, validation_rows bigint, predict_rows bigint, capped_predictions bigint,
    validation_start string, submission_path string, selected_model string,
    indicator_precision double, indicator_passed_posts bigint,
    math_sign_precision double, math_sign_passed_posts bigint,
    candidate_metrics map<string, struct<indicator_precision: double, math_sign_precision: double>>,
    notes array<string>
"""


def write_report(spark: SparkSession, path: str, report: Mapping[str, Any]) -> None:
    """Write a report as a single pretty-printed JSON file."""
    text = json.dumps(report, ensure_ascii=False, indent=2)
    Storage(spark, path).write_text(path, text + "\n")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per report. Pass a glob pattern to read reports from multiple runs."""
    return spark.read.json(path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST")
