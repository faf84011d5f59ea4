"""Serialization, scoring and prediction for linear models of ln(1 + count)."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, posexplode

from ripplecast.functions.counts import (
    clip_round,
    engagement_weight,
    inverse_log_target,
    log_target,
)
from ripplecast.functions.grams import GRAM_HASHES, row_sums, text_slices
from ripplecast.models.blocks import DENSE_WIDTH, model_inputs, text_entries
from ripplecast.models.loss import huber_loss
from ripplecast.schema import MODEL_WIDTH, PREDICTIONS, TARGETS, per_target
from ripplecast.storage import create_local_df

SCORE_COLUMNS = per_target("{}_score")
# Default n-gram hash function for weight tables that do not specify one.
STORED_GRAM_HASH = "md5"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one row of ``weights`` per target.

    Each row holds the intercept, the numeric feature weights and then the text bucket weights.
    With a ``gram_hash``, the model scores a feature table and hashes its text. Without one, it
    either scores a design matrix or has no text weights. Model size is independent of data size,
    so the weights are sent to each task and scoring needs no shuffle.
    """

    weights: np.ndarray
    gram_hash: str | None = None

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Load a model from ``target_name, feature_index, weight`` rows. Index -1 is the intercept.

        An out-of-range feature index raises ValueError. Unknown targets are ignored with a warning.
        """
        is_target = col("target_name").isin(TARGETS)
        if (
            invalid_row := weights_df.filter(~is_valid_weight())
            .orderBy(is_target.desc())
            .first()
        ):
            if invalid_row.target_name in TARGETS:
                raise ValueError(
                    f"The weight table has the unknown index {invalid_row.feature_index}"
                )
            warnings.warn(
                f"Ignoring the weights of targets like {invalid_row.target_name}",
                stacklevel=2,
            )
        weights = np.zeros((len(TARGETS), 1 + MODEL_WIDTH))
        # Collecting one row more than the model size is enough to detect duplicates.
        table = weights_df.filter(is_target).limit(weights.size + 1).toArrow()
        target_indices = pc.index_in(table["target_name"], pa.array(TARGETS)).to_numpy()
        flat_indices = (
            target_indices * weights.shape[1] + table["feature_index"].to_numpy() + 1
        )
        if len(np.unique(flat_indices)) < len(flat_indices):
            raise ValueError(
                "The weight table gives some feature of a target more than once"
            )
        weights.flat[flat_indices] = table["weight"].to_numpy()
        if not np.isfinite(weights).all():
            raise ValueError(
                "The weight table holds a weight that is null or not finite"
            )
        return cls(weights, get_stored_gram_hash(weights_df))

    def to_table(self, spark: SparkSession, pruned: bool = True) -> DataFrame:
        """Convert the model to a weight table that :meth:`from_table` can load.

        If ``pruned`` is true, zero weights other than the intercept are omitted.
        """
        weights_df = create_local_df(
            spark, list(zip(TARGETS, self.weights)), "name string, row array<double>"
        )
        return (
            weights_df.select("name", posexplode("row"))
            .filter(f"col != 0 OR pos = 0 OR NOT {pruned}")
            .selectExpr(
                "name AS target_name", "pos - 1L AS feature_index", "col AS weight"
            )
            .withColumn("gram_hash", lit(self.gram_hash).cast("string"))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add the three unclipped ``<target>_score`` columns to a feature table."""
        return _with_scores(
            features.withColumn("scores", _linear_scores(features, [self])), "0"
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the scores and the predicted integer counts, clipped to between 0 and 50,000."""
        return with_predictions(self.score(features))


def is_valid_weight() -> Column:
    """Return whether a weight table row has a known target and an in-range feature index."""
    is_feature = col("feature_index").between(-1, MODEL_WIDTH - 1)
    return (col("target_name").isin(TARGETS) & is_feature).eqNullSafe(True)


def get_stored_gram_hash(weights_df: DataFrame) -> str:
    """Return a weight table's ``gram_hash`` value, defaulting to ``STORED_GRAM_HASH``."""
    if "gram_hash" not in weights_df.columns:
        return STORED_GRAM_HASH
    hash_name = coalesce("gram_hash", lit(STORED_GRAM_HASH))
    min_name, max_name = weights_df.agg(F.min(hash_name), F.max(hash_name)).first()
    if min_name != max_name or min_name not in {None, *GRAM_HASHES}:
        raise ValueError(
            f"The weight table must name one of the hashes {list(GRAM_HASHES)}"
        )
    return min_name or STORED_GRAM_HASH


def score_with_models(features: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one scored row per post and ``model_no``, hashing each text once for all models."""
    exploded_df = features.withColumn(
        "scores", _linear_scores(features, models)
    ).withColumn("model_no", expr(f"explode(sequence(0, {len(models) - 1}))"))
    return _with_scores(exploded_df, first=f"model_no * {len(TARGETS)}")


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add predicted counts computed from the log-scale scores."""
    counts = [clip_round(inverse_log_target(name)) for name in SCORE_COLUMNS]
    return scored_df.withColumns(dict(zip(PREDICTIONS, counts)))


def post_loss(target: str) -> Column:
    """Return a scored post's engagement-weighted Huber loss for one target."""
    residual = col(f"{target}_score") - log_target(f"{target}_count")
    return engagement_weight() * huber_loss(residual)


def _with_scores(df: DataFrame, first: str) -> DataFrame:
    scores = {
        name: expr(f"scores[{first} + {i}]") for i, name in enumerate(SCORE_COLUMNS)
    }
    return df.withColumns(scores).drop("scores")


def _linear_scores(features: DataFrame, models: Sequence[LinearModel]) -> Column:
    """Return an array column with one score per model and target.

    Rows are summed independently so that identical posts get identical scores. With a matrix
    product, floating-point rounding would depend on the row's position in the batch.
    """
    (gram_hash,) = {model.gram_hash for model in models}
    weights = np.concatenate([model.weights for model in models])
    inputs = model_inputs(features, gram_hash)
    input_names = list(inputs)

    @arrow_udf("array<double>")
    def linear_scores(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), input_names)
        values = batch["numeric"].flatten().to_numpy().reshape(len(batch), -1)
        scores = np.array(
            [coef[0] + (values * coef[1:DENSE_WIDTH]).sum(axis=1) for coef in weights]
        )
        for row_slice in (
            text_slices(batch["text"]) if weights.shape[1] > DENSE_WIDTH else ()
        ):
            vectors = text_entries(batch[row_slice], gram_hash)
            for target_scores, coef in zip(
                scores[:, row_slice], weights[:, DENSE_WIDTH:]
            ):
                target_scores += row_sums(
                    vectors.value * coef.take(vectors.bucket), vectors.sizes
                )
        offsets = np.arange(0, scores.size + 1, len(weights), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, scores.T.ravel())

    return linear_scores(*inputs.values())
