"""Train, save, load and promote a text model together with its author profiles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ripplecast.functions.metric import DEFAULT_METRIC, Metric
from ripplecast.models.linear import LinearModel, is_valid_weight, post_loss
from ripplecast.models.sgd import SgdSettings, fit_text_models
from ripplecast.operators.features import feature_table
from ripplecast.operators.folds import Folds, union_folds
from ripplecast.operators.predictors import rename_for_candidate, candidate_columns
from ripplecast.operators.profiles import author_profiles
from ripplecast.operators.scoring import score_candidates
from ripplecast.operators.vectors import Design
from ripplecast.schema import COUNTS, NUMERIC_FEATURES, POST_KEY, PREDICTIONS, TARGETS
from ripplecast.skew import LookupTable
from ripplecast.sources.outputs import replace_outputs
from ripplecast.sources.results import RESULT_FOLDER, write_results
from ripplecast.storage import stage

MODEL_FOLDER = "model"
_CANDIDATE_FOLDER = "candidate"
_INVALID_WEIGHTS_FOLDER = "unknown_weights"


@dataclass(frozen=True)
class TextPredictor:
    """A linear model with the author profiles its features need and an optional ``design``."""

    model: LinearModel
    profiles: LookupTable
    design: Design | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextPredictor":
        """Load a predictor written by :meth:`save`."""
        model = LinearModel.from_table(spark.read.parquet(f"{path}/weights"))
        return cls(model, LookupTable(spark.read.parquet(f"{path}/profiles")))

    def save(self, path: str) -> None:
        """Write the weights, their n-gram hash and the author profiles to a new directory."""
        if self.design:
            raise ValueError(
                "A model on a caller's design cannot be reloaded without it"
            )
        self.model.to_table(self.profiles.table.sparkSession).write.parquet(
            f"{path}/weights"
        )
        self.profiles.table.write.parquet(f"{path}/profiles")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``<target>_score`` and ``<target>_pred`` columns to ``posts``."""
        features = feature_table(posts, self.profiles)
        model_input = self.design(features) if self.design else features
        return self.model.predict(model_input).drop(*NUMERIC_FEATURES)

    def losses(self, folds: Folds) -> DataFrame:
        """Return the mean ``fit_loss`` and ``validation_loss`` for each ``target_name``."""
        scored = self.predict(union_folds(fit=folds.fit, validation=folds.validation))
        post_losses = scored.select(
            "fold", *(post_loss(name).alias(name) for name in TARGETS)
        )
        mean_losses = [
            expr(f"avg(loss) FILTER (WHERE fold = '{fold}') AS {fold}_loss")
            for fold in ("fit", "validation")
        ]
        unpivoted = post_losses.unpivot("fold", TARGETS, "target_name", "loss")
        return unpivoted.groupBy("target_name").agg(*mean_losses)


def train_text_predictor(
    folds: Folds, settings: SgdSettings = SgdSettings(), design: Design | None = None
) -> TextPredictor:
    """Train the three regressors on the fit fold, using hashed n-grams or a custom ``design``."""
    profiles = LookupTable(author_profiles(folds.fit))
    (fit,) = fit_text_models(folds.fit, profiles, [settings], design)
    return TextPredictor(fit.model, profiles, design)


def train_and_promote_model(
    folds: Folds,
    unlabeled: DataFrame,
    stored_weights: DataFrame,
    output_dir: str,
    settings: SgdSettings = SgdSettings(),
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Train a ``fresh`` model and promote it unless ``stored`` has a better validation score.

    The fresh model is saved and reloaded before evaluation. ``output_dir`` receives the fresh
    model (``candidate``), the selected model (``model``), its result lines (``result``) and any
    invalid stored weights (``unknown_weights``). Returns the predictions of both models and of
    the selected model for the validation and unlabeled posts.
    """
    spark = unlabeled.sparkSession
    folders = [_INVALID_WEIGHTS_FOLDER, _CANDIDATE_FOLDER, RESULT_FOLDER, MODEL_FOLDER]
    with replace_outputs(spark, output_dir, folders) as staging_dir:
        stored_weights.filter(~is_valid_weight()).write.parquet(
            f"{staging_dir}/{_INVALID_WEIGHTS_FOLDER}"
        )
        stored = LinearModel.from_table(stored_weights.filter(is_valid_weight()))
        train_text_predictor(folds, settings).save(f"{staging_dir}/{_CANDIDATE_FOLDER}")
        fresh = TextPredictor.load(spark, f"{staging_dir}/{_CANDIDATE_FOLDER}")
        models = {"stored": stored, "fresh": fresh.model}

        posts = union_folds(validation=folds.validation, unlabeled=unlabeled)
        df = feature_table(posts, fresh.profiles)
        for name, model in models.items():
            df = rename_for_candidate(model.predict(df), name)
        prediction_cols = [
            column for name in models for column in candidate_columns(name)
        ]
        df = stage(df.select("fold", *POST_KEY, *COUNTS, *prediction_cols))

        scores = score_candidates(
            df.filter("fold = 'validation'"), list(models), metric=metric
        )
        passed_weights = dict(scores.select("model", "passed_weight").collect())
        best_name = (
            "fresh" if passed_weights["fresh"] >= passed_weights["stored"] else "stored"
        )
        best_predictions = dict(
            zip(PREDICTIONS, map(col, candidate_columns(best_name)))
        )
        df = df.withColumns({"model": lit(best_name), **best_predictions})
        write_results(df.filter("fold = 'unlabeled'"), f"{staging_dir}/{RESULT_FOLDER}")
        TextPredictor(models[best_name], fresh.profiles).save(
            f"{staging_dir}/{MODEL_FOLDER}"
        )
    return df
