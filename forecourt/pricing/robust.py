"""Huber regression for the price model, robust to incorrectly listed prices."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, when

from forecourt.pricing.model import PRICE_DESIGN, prediction_error, require_fit
from forecourt.pricing.regression import LeastSquares, LinearFit

# The loss is linear instead of quadratic for errors above this fraction of the segment average.
HUBER_THRESHOLD = 0.15


@dataclass(frozen=True)
class RobustFit:
    fit: LinearFit
    loss: float
    passes: int
    converged: bool


def huber_loss(error: Column, delta: float = HUBER_THRESHOLD) -> Column:
    abs_err = F.abs(error)
    return when(abs_err <= delta, abs_err * abs_err / 2).otherwise(
        delta * (abs_err - delta / 2)
    )


def fit_huber(
    training_df: DataFrame,
    delta: float = HUBER_THRESHOLD,
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> RobustFit:
    """Minimise the Huber loss by iteratively reweighted least squares.

    Every iteration lowers the loss; the fit has converged when the relative improvement is at most
    ``tolerance``. MLlib's Huber regression is unsuitable here because it rescales the threshold
    ``delta`` by an estimate of the noise.
    """
    df = training_df
    weight = None
    previous_loss = math.inf
    for iteration in range(1, max_iterations + 1):
        fit = require_fit(LeastSquares(df, PRICE_DESIGN, weight).solve())
        df = PRICE_DESIGN.predict(training_df, fit, "predicted_ratio")
        loss = df.agg(F.sum(huber_loss(prediction_error(), delta))).first()[0]
        if previous_loss - loss <= tolerance * loss:
            return RobustFit(fit, loss, iteration, converged=True)
        weight = delta / greatest(F.abs(prediction_error()), lit(delta))
        previous_loss = loss
    return RobustFit(fit, loss, max_iterations, converged=False)
