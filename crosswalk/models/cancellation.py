"""Predict appointment cancellations. A cancelled appointment does not keep its provider in scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    hour,
    lit,
    log,
    posexplode,
    weekday,
)

from crosswalk.functions.clock import time_literal
from crosswalk.functions.logic import as_flag
from crosswalk.models.logistic import fit_logistic_regression
from crosswalk.operators.joins import join_skewed
from crosswalk.records.appointments import WORKPLACE_KEY, is_booking, is_cancelled
from crosswalk.session import bounded_tasks
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables

# Categorical features used to predict cancellation.
FEATURES = ("provider_id", "facility_id", "weekday", "hour")

# Cardinality is bounded (7 and 24) regardless of data volume, so these lookups are safe to broadcast.
CALENDAR_FEATURES = ("weekday", "hour")

# Pseudo-count that smooths each rate toward the global rate, limiting the influence of small samples.
PRIOR_BOOKINGS = 20


def predict_cancellation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cancellation probability and actual outcome for each booking from the run month onward.

    The model trains only on earlier bookings. Provider, facility, weekday and hour are target-encoded by
    cancellation rate and fed to a logistic regression. Null or unseen values fall back to the global rate.
    """
    encounters = open_tables(spark, source).read("encounters")
    with bounded_tasks(spark, encounters):
        return stage(_predict_cancellations(encounters, settings))


def _predict_cancellations(encounters: DataFrame, settings: Settings) -> DataFrame:
    is_training = col("enc_ts") < time_literal(settings.run_date.replace(day=1))
    train_df = stage(
        _extract_booking_features(encounters.filter(is_training), settings).drop(
            "encounter_id"
        )
    )
    scoring_df = _extract_booking_features(encounters.filter(~is_training), settings)

    category_stats = stage(
        train_df.select(
            "cancelled", posexplode(array(*FEATURES)).alias("trait", "value")
        )
        .groupBy("trait", "value")
        .agg(count("*").alias("bookings"), F.sum("cancelled").alias("cancellations"))
    )
    global_rate = (
        category_stats.agg(
            (F.sum("cancellations") + 1) / (F.sum("bookings") + 2)
        ).first()[0]
        or 0.5
    )
    features = {feature: col(f"{feature}_log_odds") for feature in FEATURES}
    probability = fit_logistic_regression(
        _add_log_odds(train_df, category_stats, global_rate, is_counted=True),
        features,
        "cancelled",
    )
    return _add_log_odds(
        scoring_df, category_stats, global_rate, is_counted=False
    ).select(
        "encounter_id", *WORKPLACE_KEY, "cancelled", probability.alias("probability")
    )


def _extract_booking_features(encounters: DataFrame, settings: Settings) -> DataFrame:
    return (
        encounters.filter(is_booking() & col("status").isNotNull())
        .select(
            "encounter_id",
            *WORKPLACE_KEY,
            weekday("enc_ts").alias("weekday"),
            hour("enc_ts").alias("hour"),
            as_flag(is_cancelled(settings)).alias("cancelled"),
        )
        .distinct()
    )


def _add_log_odds(
    bookings: DataFrame, category_stats: DataFrame, global_rate: float, is_counted: bool
) -> DataFrame:
    """Target-encode each feature as its smoothed cancellation log odds minus the global log odds.

    Set ``is_counted`` when the bookings are included in ``category_stats`` to use leave-one-out encoding.
    Otherwise each booking's label would leak into its features and the regression would overfit.
    """
    excluded_bookings, excluded_cancellations = (
        (1, col("cancelled")) if is_counted else (0, 0)
    )
    smoothed_cancellations = (
        col("cancellations") - excluded_cancellations + PRIOR_BOOKINGS * global_rate
    )
    rate = smoothed_cancellations / (
        col("bookings") - excluded_bookings + PRIOR_BOOKINGS
    )
    log_odds_ratio = coalesce(_log_odds(rate) - _log_odds(lit(global_rate)), lit(0.0))
    for index, feature in enumerate(FEATURES):
        lookup = (
            category_stats.filter(col("trait") == index)
            .withColumnRenamed("value", feature)
            .drop("trait")
        )
        bookings = (
            join_skewed(
                bookings,
                broadcast(lookup) if feature in CALENDAR_FEATURES else lookup,
                [feature],
                "left",
            )
            .withColumn(f"{feature}_log_odds", log_odds_ratio)
            .drop("bookings", "cancellations")
        )
    return bookings


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
