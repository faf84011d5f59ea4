"""Per-post expressions for the engagement-weighted threshold metric."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ripplecast.functions.counts import WEIGHT_CAP, engagement_weight
from ripplecast.schema import COUNTS, PREDICTIONS

Triplet = Sequence[Column | str]


@dataclass(frozen=True)
class Metric:
    """Evaluation metric that defines the pass threshold and the weight of each post.

    Each count's deviation is ``(prediction - actual) / (actual + offset)``. A post's precision is 1
    minus the deviations weighted by ``shares``, and the post passes if that is strictly above
    ``threshold``. Exact ties are common, so the precision is never rounded.
    """

    threshold: float = 0.8
    weight_cap: int = WEIGHT_CAP
    absolute: bool = True
    offset: float = 5.0
    shares: tuple[float, float, float] = (0.5, 0.25, 0.25)

    def deviations(self, predicted: Triplet = PREDICTIONS) -> list[Column]:
        """Return the signed relative error of each count."""
        predicted_cols = [
            col(value) if isinstance(value, str) else value for value in predicted
        ]
        actual_cols = [expr(f"double({count})") for count in COUNTS]
        return [
            (value - actual) / (actual + self.offset)
            for value, actual in zip(predicted_cols, actual_cols)
        ]

    def precision(self, predicted: Triplet = PREDICTIONS) -> Column:
        """Return the post's unclamped precision, which is 1 for a perfect prediction."""
        precision = lit(1.0)
        for share, deviation in zip(self.shares, self.deviations(predicted)):
            precision -= (F.abs(deviation) if self.absolute else deviation) * share
        return precision

    def passes(self, predicted: Triplet = PREDICTIONS) -> Column:
        """Return whether the precision exceeds the threshold."""
        return self.precision(predicted) > self.threshold

    def weight(self) -> Column:
        """Return the post's weight, computed from its actual counts."""
        return engagement_weight(self.weight_cap)


DEFAULT_METRIC = Metric()
