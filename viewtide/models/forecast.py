"""Forecast each video's view gain over the next seven days.

A single linear regression across all videos predicts the gain from recent growth, view count and
age, all log-transformed. Every snapshot that has another exactly one week later is a training
example. There are few enough features to fit the model in one pass with the normal equation solver.
"""

from datetime import date, timedelta
from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.analysis.history import WEEK, video_days, views_on, with_views
from viewtide.functions.dates import utc_date
from viewtide.session import checkpoint

# Lookback windows for the growth features, counted in snapshots.
WINDOW_DAYS = (1, 3, 7, 14)
# Upper bound on predictions: the natural log of the maximum signed 64-bit integer.
MAX_LOG_GAIN = 43.7


def _safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating negative and null values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def _build_features() -> Column:
    """Build a video's feature array as of each snapshot date, without lookahead."""

    def weekly_rate(lag: int) -> Column:
        gain, days = (
            value - F.lag(value, lag).over(video_days())
            for value in (F.col("view_count"), F.unix_date("snapshot_date"))
        )
        return WEEK * F.try_divide(gain, days)

    # Fall back to the next shorter window when there is not enough history.
    rates = list(
        accumulate(
            map(weekly_rate, WINDOW_DAYS),
            lambda fallback, rate: F.coalesce(rate, fallback),
        )
    )
    # Include the minimum rate because it is the most robust to a single spike.
    growth_features = [_safe_log1p(rate) for rate in (*rates, F.least(*rates))]
    age = F.greatest(F.datediff("snapshot_date", "pub_date"), F.lit(1))
    base_features = [
        _safe_log1p(F.col("view_count")),
        _safe_log1p(age),
        _safe_log1p(WEEK * F.col("view_count") / age),
    ]
    # A first snapshot has no growth rate, so interaction terms give its base features separate weights.
    is_first = rates[0].isNull().cast("double")
    return F.array(
        *growth_features,
        *base_features,
        is_first,
        *[is_first * value for value in base_features]
    )


def forecast(catalog_df: DataFrame, facts_df: DataFrame, origin: date) -> DataFrame:
    """Return the ``predicted_gain`` for each video that has a view count on ``origin``.

    The model trains on all facts up to and including ``origin`` and never reads later ones. Without
    training examples, the forecast is 0.
    """
    history_df = with_views(facts_df).where(F.col("snapshot_date") <= origin)
    pub_dates_df = catalog_df.select(
        "video_id", utc_date("published_at").alias("pub_date")
    )
    features_df = checkpoint(
        history_df.join(pub_dates_df, "video_id", "left").select(
            "video_id",
            "snapshot_date",
            F.col("view_count").alias("origin_views"),
            (views_on(WEEK) - F.col("view_count")).alias("next_gain"),
            _build_features().alias("features"),
        )
    )
    log_gain = _fit_model(features_df.dropna(subset="next_gain"))
    gain = F.expm1(F.greatest(F.least(log_gain, F.lit(MAX_LOG_GAIN)), F.lit(0.0)))
    origin_df = features_df.where(F.col("snapshot_date") == origin)
    return origin_df.select("video_id", "origin_views", gain.alias("predicted_gain"))


def _fit_model(examples_df: DataFrame) -> Column:
    """Fit the regression and return it as a column expression over ``features``.

    Coefficients are rounded to six decimals for reproducibility. Further digits depend on task
    completion order and would differ between runs on the same data.
    """
    if examples_df.isEmpty():
        return F.lit(0.0)
    train_df = examples_df.select(
        array_to_vector(F.col("features")).alias("features"),
        _safe_log1p(F.col("next_gain")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
    intercept, *weights = np.around([model.intercept, *model.coefficients], 6).tolist()
    return intercept + sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights)
    )


def backtest(catalog_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Forecast from one week before the latest snapshot and add the observed ``actual_gain``."""
    latest_date = facts_df.agg(F.max("snapshot_date")).first()[0] or date.max
    actuals_df = facts_df.where(F.col("snapshot_date") == latest_date).select(
        "video_id", "view_count"
    )
    return (
        forecast(catalog_df, facts_df, latest_date - timedelta(days=WEEK))
        .join(actuals_df, "video_id", "left")
        .withColumn("actual_gain", F.col("view_count") - F.col("origin_views"))
        .select("video_id", "origin_views", "actual_gain", "predicted_gain")
    )


def mean_log_error(backtest_df: DataFrame) -> float | None:
    """Return the mean absolute error of ln(1 + gain) over videos with a non-null actual gain."""
    error = F.abs(
        _safe_log1p(F.col("predicted_gain")) - _safe_log1p(F.col("actual_gain"))
    )
    return backtest_df.dropna(subset="actual_gain").agg(F.avg(error)).first()[0]
