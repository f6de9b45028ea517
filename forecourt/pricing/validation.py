"""Out-of-sample evaluation of the price model: backtesting and cross-validation."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from forecourt.errors import NoUsableOffersError
from forecourt.functions.times import month_start, timestamp_literal
from forecourt.pricing.features import MODEL_FEATURES, PRICING_YEAR
from forecourt.pricing.market import Market
from forecourt.pricing.model import (
    PRICE_DESIGN,
    PriceModel,
    prediction_error,
    root_mean_square,
)
from forecourt.pricing.regression import FIT_TYPE, LeastSquares
from forecourt.schema import DOUBLE, TIMESTAMP, struct_type
from forecourt.sources.tables import empty_table

NUM_FOLDS = 5
RIDGE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def fold_number(num_folds: int = NUM_FOLDS) -> Column:
    """Assign each row a fold by ``row_id``, or by URL hash if it was inserted without an ID."""
    return pmod(coalesce("row_id", xxhash64("url")), lit(num_folds)).cast("int")


def backtest(
    offers: DataFrame, cutoff: date, pricing_year: int = PRICING_YEAR
) -> DataFrame:
    """Train on offers first seen before ``cutoff`` and return monthly error metrics on the rest."""
    is_before_cutoff = col("first_seen") < timestamp_literal(cutoff)
    try:
        model = PriceModel.train(
            Market(offers.filter(is_before_cutoff), MODEL_FEATURES, pricing_year)
        )
        rated = model.rate_frozen(offers.filter(~is_before_cutoff))
    except NoUsableOffersError:
        # Test offers cannot be scored without segment averages from the training period.
        schema = struct_type(
            first_seen=TIMESTAMP, price_ratio=DOUBLE, predicted_ratio=DOUBLE
        )
        rated = empty_table(offers.sparkSession, schema)
    error = prediction_error()
    return rated.groupBy(month_start("first_seen").alias("month_start")).agg(
        count("*").alias("test_rows"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(1 - col("price_ratio")).alias("baseline_rmse"),
    )


def cross_validate(
    training: DataFrame,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return k-fold cross-validation error metrics for each ridge penalty.

    All models are fitted from a single per-fold aggregation and scored together, so the input is
    scanned twice regardless of the number of penalties.
    """
    with_folds = training.withColumn("fold", fold_number(num_folds))
    solver = LeastSquares(with_folds, PRICE_DESIGN, fold="fold")
    trials = [
        [
            {"penalty": penalty, "fit": asdict(fit)}
            for penalty in penalties
            if (fit := solver.solve(penalty, leave_out=fold))
        ]
        for fold in range(num_folds)
    ]
    trials_by_fold = from_json(
        lit(json.dumps(trials)), f"array<array<struct<penalty:double,fit:{FIT_TYPE}>>>"
    )
    errors = (
        with_folds.select("*", inline(get(trials_by_fold, "fold")))
        .withColumn("predicted_ratio", PRICE_DESIGN.prediction(col("fit")))
        .select("penalty", prediction_error().alias("error"))
    )
    # Include every penalty in the report, even those with no predictions.
    all_penalties = training.sparkSession.tvf.explode(
        lit([float(p) for p in penalties])
    )
    return (
        errors.unionByName(all_penalties.toDF("penalty"), allowMissingColumns=True)
        .groupBy("penalty")
        .agg(
            count("error").alias("test_rows"),
            root_mean_square(col("error")).alias("rmse"),
            avg(F.abs("error")).alias("mae"),
        )
    )
