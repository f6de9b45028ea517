"""Linear regression on numeric features and one-hot encoded categorical features.

A full set of indicators is collinear, so many coefficient vectors fit equally well but give
different predictions for unseen levels. The solver always returns the minimum-norm solution on
standardized features.

One pass aggregates the rows into ``cells``. The conjugate gradient method then partials the
indicators out of every numeric column, in time linear in the number of cells, and an SVD fits the
residuals. No step forms the normal equations, and the same steps apply at any data size.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, when

from forecourt.errors import ForecourtError
from forecourt.pricing.cells import aggregate_cells, level_numbers, to_value_matrix

# On standardized data: the gradient norm at which an indicator fit has converged, and the cutoff
# below which a singular value is treated as rounding noise from those fits.
_GRADIENT_TOLERANCE = 1e-13
_RANK_TOLERANCE = 1e-11

FIT_TYPE = (
    "struct<base:double,means:array<double>,deviations:array<double>,slopes:array<double>,"
    "levels:array<struct<seen:map<string,double>,missing:double,unseen:double>>>"
)

Levels = list[list[str | None]]


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, centred so that each feature's effect averages 0 in training.

    ``means``, ``deviations`` and ``slopes`` describe the numeric features. ``levels`` has, for
    each categorical feature, the effect of every ``seen`` value, of a ``missing`` value if nulls
    were seen, and of any ``unseen`` value.
    """

    base: float
    means: list[float]
    deviations: list[float]
    slopes: list[float]
    levels: list[dict]

    @property
    def feature_count(self) -> int:
        indicator_count = sum(
            len(f["seen"]) + (f["missing"] is not None) for f in self.levels
        )
        return len(self.slopes) + indicator_count

    def column(self) -> Column:
        """Return the fit as a constant column of type ``FIT_TYPE``."""
        return from_json(lit(json.dumps(asdict(self))), FIT_TYPE)


@dataclass(frozen=True)
class Design:
    """The target and feature columns of a regression."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def effects(self, fit: Column) -> dict[str, Column]:
        """Return each feature's additive effect, given a ``FIT_TYPE`` column or constant."""
        effects = {
            name: (F.col(name) - fit["means"][i]) * fit["slopes"][i]
            for i, name in enumerate(self.numeric)
        }
        for i, name in enumerate(self.categorical):
            levels, value = fit["levels"][i], F.col(name)
            effect = when(value.isNull(), levels["missing"]).otherwise(
                levels["seen"][value]
            )
            effects[name] = coalesce(effect, levels["unseen"])
        return effects

    def prediction(self, fit: Column) -> Column:
        return sum(self.effects(fit).values(), fit["base"])

    def predict(self, df: DataFrame, fit: LinearFit, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. This is a projection, so it supports streaming."""
        with_fit_df = df.withColumn("_fit", fit.column())
        return with_fit_df.withColumn(output_col, self.prediction(F.col("_fit"))).drop(
            "_fit"
        )


class LeastSquares:
    """A least-squares problem that can be solved for several ridge penalties and folds.

    Rows with a null target contribute only their category levels.
    """

    def __init__(
        self,
        df: DataFrame,
        design: Design,
        weight: Column | None = None,
        fold: str | None = None,
    ):
        self._design, self._fold = design, fold
        self._cells = build_regression_cells(
            df, design, weight, [fold] if fold else []
        ).toArrow()

    def solve(
        self, penalty: float = 0.0, leave_out: int | None = None
    ) -> LinearFit | None:
        """Minimise the MSE plus ``penalty`` times the sum of squared standardized coefficients.

        ``leave_out`` is the fold to hold out. Returns None if there are no training rows.
        """
        cells = self._cells
        if leave_out is not None:
            cells = cells.filter(pc.field(self._fold) != leave_out)
        return solve_cells(cells, self._design, penalty)


def build_regression_cells(
    df: DataFrame, design: Design, weight: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``df`` into the sufficient statistics for one regression per ``by`` group."""
    weight = when(
        F.col(design.target).isNotNull(), lit(1.0) if weight is None else weight
    )
    return aggregate_cells(
        df, design.categorical, [*design.numeric, design.target], weight, by
    )


def solve_cells(
    table: pa.Table, design: Design, penalty: float = 0.0
) -> LinearFit | None:
    """Fit a regression from the output of ``build_regression_cells``."""
    cells = table.filter(pc.field("weight").is_valid())
    width = len(design.numeric) + 1
    weights = cells["weight"].to_numpy()
    if not weights.any():
        return None
    rel_weights = weights / weights.sum()
    values = to_value_matrix(cells, width)
    shift = values[rel_weights.argmax()]
    means = shift + rel_weights @ (values - shift)
    between = np.sqrt(rel_weights)[:, None] * (values - means)
    within = to_value_matrix(
        table.filter(pc.field("weight").is_null()), width
    ) / np.sqrt(weights.sum())
    stddevs = np.hypot.reduce(np.vstack([between, within]), axis=0, initial=0)
    scale = np.where(stddevs > 0, stddevs, np.inf)

    indicators = _IndicatorMatrix(
        [cells[col] for col in design.categorical], rel_weights, penalty
    )
    numeric_coefs = _solve_numeric_weights(
        between / scale, within / scale, indicators, penalty
    )
    level_coefs, _ = indicators.fit(between / scale @ np.append(-numeric_coefs, 1))
    return _build_centred_fit(
        design,
        indicators.levels,
        means[-1],
        np.concatenate([means[:-1], indicators.shares]),
        stddevs[:-1],
        np.concatenate([numeric_coefs / scale[:-1], level_coefs / indicators.scale])
        * stddevs[-1],
    )


class _IndicatorMatrix:
    """A matrix-free representation of the standardized indicators of weighted cells."""

    def __init__(
        self, columns: list[pa.ChunkedArray], rel_weights: np.ndarray, penalty: float
    ):
        self._roots = np.sqrt(rel_weights)
        self._penalty = penalty
        self.levels = []
        self._slots = []
        level_freqs = []
        has_variance = []
        for codes, levels in map(level_numbers, columns):
            self._slots.append(codes + sum(map(len, self.levels)))
            self.levels.append(levels.to_pylist())
            level_freqs.append(np.bincount(codes, rel_weights))
            has_variance.append(
                (level_freqs[-1] > 0) & (np.count_nonzero(level_freqs[-1]) > 1)
            )
        self.shares = np.concatenate(level_freqs)
        variances = np.where(
            np.concatenate(has_variance), self.shares * (1 - self.shares), np.inf
        )
        self.scale = np.sqrt(variances)

    def fit(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Regress ``target`` on the indicators using the conjugate gradient method.

        Returns the minimum-norm coefficients and the residual augmented with the penalty terms.
        """
        coefs = np.zeros(len(self.shares))
        residual = target.copy()
        direction = gradient = self._correlations(residual)
        for _ in range(100 + 10 * len(coefs)):
            if (grad_norm_sq := gradient @ gradient) <= _GRADIENT_TOLERANCE**2:
                return coefs, np.concatenate([residual, np.sqrt(self._penalty) * coefs])
            pred_delta = self._predictions(direction)
            step = grad_norm_sq / (
                pred_delta @ pred_delta + self._penalty * direction @ direction
            )
            coefs += step * direction
            residual -= step * pred_delta
            gradient = self._correlations(residual) - self._penalty * coefs
            direction = gradient + gradient @ gradient / grad_norm_sq * direction
        raise ForecourtError(
            "The least-squares fit does not converge; is a feature infinite?"
        )

    def _predictions(self, coefs: np.ndarray) -> np.ndarray:
        raw_coefs = coefs / self.scale
        return self._roots * (
            sum(raw_coefs[idx] for idx in self._slots) - self.shares @ raw_coefs
        )

    def _correlations(self, residual: np.ndarray) -> np.ndarray:
        weighted = self._roots * residual
        level_sums = sum(
            np.bincount(idx, weighted, len(self.shares)) for idx in self._slots
        )
        return (level_sums - self.shares * weighted.sum()) / self.scale


def _solve_numeric_weights(
    between: np.ndarray,
    within: np.ndarray,
    indicators: _IndicatorMatrix,
    penalty: float,
) -> np.ndarray:
    """Solve for the standardized numeric coefficients. The last input column is the target."""
    n_features = between.shape[1] - 1
    level_coefs, residuals = map(
        np.column_stack, zip(*map(indicators.fit, between.T), strict=True)
    )
    system = np.vstack(
        [residuals, within, np.sqrt(penalty) * np.eye(n_features, n_features + 1)]
    )
    u, singular_values, vt = np.linalg.svd(system[:, :-1], full_matrices=False)
    nonzero = singular_values > _RANK_TOLERANCE
    coefs = vt[nonzero].T @ (u[:, nonzero].T @ system[:, -1] / singular_values[nonzero])
    # Null-space directions do not change the fit, so use them to minimise the norm of the
    # numeric and indicator coefficients together.
    null_basis = vt[~nonzero].T
    effects = np.vstack([np.eye(n_features), level_coefs[:, :-1]])
    rhs = np.concatenate([np.zeros(n_features), level_coefs[:, -1]]) - effects @ coefs
    return coefs + null_basis @ np.linalg.lstsq(effects @ null_basis, rhs)[0]


def _build_centred_fit(
    design: Design,
    levels: Levels,
    intercept: float,
    means: np.ndarray,
    stddevs: np.ndarray,
    slopes: np.ndarray,
) -> LinearFit:
    """Build a ``LinearFit`` from slopes ordered as numeric features, then all indicators."""
    start = len(design.numeric)
    numeric_params = [values[:start].tolist() for values in (means, stddevs, slopes)]
    effects = []
    for values in levels:
        freqs, coefs = (
            means[start : start + len(values)],
            slopes[start : start + len(values)],
        )
        start += len(values)
        unseen = -float(freqs @ coefs)
        # Spark map lookups are linear scans, so put the most frequent levels first.
        seen = {
            values[i]: unseen + float(coefs[i])
            for i in np.argsort(-freqs, kind="stable")
        }
        effects.append(
            {"missing": seen.pop(None, None), "seen": seen, "unseen": unseen}
        )
    return LinearFit(float(intercept), *numeric_params, effects)
