"""A linear model for detecting metered fares inconsistent with trip distance and duration."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from tripdock.feeds import YELLOW, Feed
from tripdock.functions.measures import minutes_between
from tripdock.sources.data_folder import read_lake_rows

METERED_RATE = 1
PREDICTORS = ("trip_distance", "trip_minutes")

# Trips outside these inclusive ranges are recording errors or outliers unsuitable for training.
TYPICAL_TRIP_BOUNDS = {
    "trip_distance": (0.1, 100),
    "trip_minutes": (1, 180),
    "fare_amount": (1, 300),
}


def fare_consistency_model(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = YELLOW,
    score_from: date = date(2020, 12, 1),
) -> DataFrame:
    """Predict fares for typical metered trips from ``score_from`` on, training on earlier ones."""
    pickup = col(feed.pickup_column)
    trips = (
        read_lake_rows(spark, data_dir, feed)
        .filter(col("ratecodeid") == METERED_RATE)
        .withColumn("trip_minutes", minutes_between(pickup, col(feed.dropoff_column)))
        .select(pickup, *TYPICAL_TRIP_BOUNDS)
    )
    for name, (low, high) in TYPICAL_TRIP_BOUNDS.items():
        trips = trips.filter(col(name).between(low, high))
    in_scoring_period = pickup >= lit(score_from.isoformat()).cast("timestamp_ntz")
    prediction = fit_linear(trips.filter(~in_scoring_period), PREDICTORS, "fare_amount")
    return trips.filter(in_scoring_period).withColumn("predicted_fare", prediction)


def fit_linear(train_df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit a least-squares regression and return the prediction of ``target`` as an expression.

    The coefficients are derived from means and covariances computed in a single aggregation.
    Constant and collinear features are supported. The prediction is null if ``train_df`` is empty.
    """
    columns = [*features, target]
    means, covariances = train_df.agg(
        array(*map(avg, columns)),
        array(
            *[
                array(*[covar_pop(feature, column) for column in columns])
                for feature in features
            ]
        ),
    ).first()
    if means[-1] is None:
        return lit(None).cast("double")
    cov_matrix = np.array(covariances)
    coefs = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[
        0
    ].tolist()
    terms = (
        coef * (col(name) - mean) for name, mean, coef in zip(features, means, coefs)
    )
    return sum(terms, lit(means[-1]))
