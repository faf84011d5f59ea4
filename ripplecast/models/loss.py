"""The training objective: mean engagement-weighted Huber loss plus an L2 penalty.

The loss is quadratic within 0.1 of the label and linear beyond that, which limits the influence of
outliers such as viral posts. The intercept is never penalized.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

HUBER_WIDTH = 0.1
DEFAULT_PENALTY = 0.0005
# Curvature estimate at a typical residual of 2/3, used before any residuals are available.
TYPICAL_CURVATURE = 0.15


def huber_loss(residual: Column) -> Column:
    """Return the unweighted Huber loss of a residual (score minus label)."""
    clipped = least(F.abs(residual), lit(HUBER_WIDTH))
    return clipped * (F.abs(residual) - clipped / 2)


def huber_gradients(residuals: np.ndarray) -> np.ndarray:
    """Return the derivative of the Huber loss with respect to each residual."""
    return np.clip(residuals, -HUBER_WIDTH, HUBER_WIDTH)


def huber_losses(residuals: np.ndarray) -> np.ndarray:
    """Compute :func:`huber_loss` for a NumPy array of residuals."""
    gradients = huber_gradients(residuals)
    return gradients * (residuals - gradients / 2)


def build_penalty_vector(penalty: float, size: int) -> np.ndarray:
    """Return L2 penalty coefficients for ``size`` weights, with 0 for the intercept at index 0."""
    return np.where(np.arange(size) > 0, penalty, 0.0)
