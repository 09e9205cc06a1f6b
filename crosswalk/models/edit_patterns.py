"""Detect anomalies in each staff member's daily code edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    dense_rank,
    explode,
    greatest,
    hour,
    lit,
    median,
    nullif,
    percentile_approx,
    pmod,
    rint,
    sequence,
    sqrt,
    weekday,
    when,
)

from crosswalk.functions.clock import truncate_to_day
from crosswalk.functions.logic import as_flag
from crosswalk.records.audit import AUDIT_LOG, filter_manual_edits
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables

USER_DAY_KEY = ["user_id", "edit_day"]

# A user is considered active for this many hours before and after each edit.
NEARBY_HOURS = 3

# Weight, in days, of the all-staff prior in each user's baseline, so that new users can be scored too.
PRIOR_DAYS = 5

# An hour or weekday is anomalous if the user is active in it on less than this share of their other days.
ANOMALY_SHARE_THRESHOLD = 0.02

# Minimum robust z-score of a user's daily edit volume for the day to count as a bulk change.
BULK_SCORE_THRESHOLD = 3.5
MAD_TO_STDDEV = 1.4826
# Approximate standard deviation of the square root of a Poisson count, used as a noise floor.
NOISE_STDDEV = 0.5


def unusual_edit_days(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each day on which a staff member edited codes against that user's baseline.

    ``reasons`` lists the anomalies found: ``bulk`` for far more edits than ``usual_edits``, and ``odd_hours``
    or ``odd_weekday`` for edits at an hour or on a weekday when the user is rarely active. The log is
    pre-aggregated to one row per user, day and hour, so groups stay small even for the busiest user.
    """
    tables = open_tables(spark, source)
    offset = col("offset")
    hourly_edits = stage(
        filter_manual_edits(tables.read(AUDIT_LOG), tables, settings)
        .groupBy(
            "user_id",
            truncate_to_day("updated_at").alias("edit_day"),
            hour("updated_at").alias("hour"),
        )
        .count()
        .withColumn("offset", explode(sequence(lit(-NEARBY_HOURS), lit(NEARBY_HOURS))))
        .groupBy(*USER_DAY_KEY, pmod(col("hour") + offset, lit(24)).alias("habit"))
        .agg(F.sum(when(offset == 0, col("count")).otherwise(0)).alias("edits"))
    )
    daily_edits = stage(
        _flag_anomalous_patterns(hourly_edits)
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.sum("edits").alias("edits"),
            F.sum(col("edits") * col("is_odd")).alias("odd_hour_edits"),
        )
    )
    scored = _score_volume(
        _flag_anomalous_patterns(daily_edits.withColumn("habit", weekday("edit_day"))),
        daily_edits,
    )
    anomaly_rules = {
        "bulk": col("volume_score") >= BULK_SCORE_THRESHOLD,
        "odd_hours": col("odd_hour_edits") > 0,
        "odd_weekday": col("is_odd") == 1,
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in anomaly_rules.items())
    )
    return scored.select(
        *USER_DAY_KEY,
        "edits",
        "usual_edits",
        "volume_score",
        "odd_hour_edits",
        as_flag(reasons != "").alias("is_unusual"),
        nullif(reasons, lit("")).alias("reasons"),
    )


def _flag_anomalous_patterns(df: DataFrame) -> DataFrame:
    """Add ``is_odd`` to rows unique by user, day and ``habit``, excluding each day from its user's history."""
    total_user_days = df.agg(count_distinct(*USER_DAY_KEY)).scalar()
    staff_prior = (
        df.groupBy("habit")
        .count()
        .select("habit", (col("count") / total_user_days).alias("staff_share"))
    )
    user_window = Window.partitionBy("user_id")
    other_days = F.max("day_no").over(user_window) - 1
    other_matching_days = count("*").over(Window.partitionBy("user_id", "habit")) - 1
    smoothed_share = (other_matching_days + PRIOR_DAYS * col("staff_share")) / (
        other_days + PRIOR_DAYS
    )
    # Safe to broadcast: there are at most 24 hours or seven weekdays.
    return (
        df.join(broadcast(staff_prior), "habit")
        .withColumn("day_no", dense_rank().over(user_window.orderBy("edit_day")))
        .select(
            *df.columns,
            as_flag(smoothed_share < ANOMALY_SHARE_THRESHOLD).alias("is_odd"),
        )
    )


def _score_volume(df: DataFrame, daily_edits: DataFrame) -> DataFrame:
    """Add ``usual_edits`` and ``volume_score``, using medians so bulk days do not distort a user's baseline."""
    user_window = Window.partitionBy("user_id")
    volume = sqrt("edits")
    baseline = col("usual_volume")
    has_history = count("*").over(user_window) > PRIOR_DAYS
    staff_median = daily_edits.agg(percentile_approx(volume, 0.5)).scalar()
    robust_stddev = when(
        has_history, MAD_TO_STDDEV * median(F.abs(volume - baseline)).over(user_window)
    )
    z_score = (volume - baseline) / greatest(robust_stddev, lit(NOISE_STDDEV))
    df = df.withColumn(
        "usual_volume",
        when(has_history, median(volume).over(user_window)).otherwise(staff_median),
    )
    return df.withColumns(
        {"usual_edits": rint(baseline * baseline), "volume_score": z_score}
    )
