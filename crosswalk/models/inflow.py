"""Forecast the number of actions queued per interface and day, for planning apply runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    regr_slope,
    try_divide,
    when,
)

from crosswalk.families import INTERFACE_KEY
from crosswalk.functions.clock import date_literal, time_literal
from crosswalk.operators.calendars import fill_missing_days, clamp_to_date_range
from crosswalk.records.queue import QUEUE, filter_interface_entries
from crosswalk.settings import DEFAULTS, DateRange, Settings, shift_months
from crosswalk.sources.tables import open_tables

# All periods are whole weeks, so every weekday is weighted equally.
HORIZON_DAYS = 28
BASELINE_DAYS = 28
LEVEL_DAYS = 56
SEASONALITY_DAYS = 182

# Pseudo-count that smooths an interface's weekly seasonality toward its family's.
PRIOR_ACTIONS = 500
# Cap on the trend adjustment in either direction, as a fraction of the recent level.
MAX_GROWTH = 0.5


def forecast_queue_inflow(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    start: date | None = None,
) -> DataFrame:
    """Forecast each interface's daily inflow for the four weeks from ``start``, using only earlier data.

    The forecast is the product of the interface's recent level, its family's trend and its weekly seasonality.
    By default it starts in the month before the run, so it can be backtested against ``actual`` and
    ``baseline``, the mean of the preceding four weeks. Pass tomorrow as ``start`` to forecast future dates.
    """
    start = start or shift_months(settings.run_at.date().replace(day=1), -1)
    # All older rows are clamped to one extra leading day, used only to establish that the interface exists.
    date_range = DateRange(
        start - timedelta(days=SEASONALITY_DAYS + 1),
        start + timedelta(days=HORIZON_DAYS - 1),
    )
    daily_counts = (
        filter_interface_entries(open_tables(spark, source).read(QUEUE))
        .filter(col("created_at") < time_literal(start + timedelta(days=HORIZON_DAYS)))
        .groupBy(
            *INTERFACE_KEY,
            clamp_to_date_range("created_at", date_range).alias("forecast_day"),
        )
        .agg(count("*").alias("actual"))
    )
    day_offset = datediff("forecast_day", date_literal(start))

    def recent_inflow(lookback_days: int) -> Column:
        return when(day_offset.between(-lookback_days, -1), col("actual"))

    def sum_inflow(lookback_days: int, window: WindowSpec) -> Column:
        return F.sum(recent_inflow(lookback_days)).over(window)

    # These windows run over one row per interface and day, regardless of queue size.
    weekday = F.weekday("forecast_day")
    family_window = Window.partitionBy("family")
    family_weekday_window = Window.partitionBy("family", weekday)
    interface_window = Window.partitionBy(*INTERFACE_KEY)
    interface_weekday_window = Window.partitionBy(*INTERFACE_KEY, weekday)

    family_share = (sum_inflow(SEASONALITY_DAYS, family_weekday_window) + 1) / (
        sum_inflow(SEASONALITY_DAYS, family_window) + 7
    )
    weekday_share = (
        sum_inflow(SEASONALITY_DAYS, interface_weekday_window)
        + PRIOR_ACTIONS * family_share
    ) / (sum_inflow(SEASONALITY_DAYS, interface_window) + PRIOR_ACTIONS)
    weekly_slope = regr_slope(
        recent_inflow(SEASONALITY_DAYS), floor(day_offset / 7)
    ).over(family_window)
    weekly_growth = coalesce(
        try_divide(weekly_slope, avg(recent_inflow(LEVEL_DAYS)).over(family_window)),
        lit(0.0),
    )
    growth = greatest(
        lit(-MAX_GROWTH),
        least(lit(MAX_GROWTH), weekly_growth * (day_offset + LEVEL_DAYS / 2) / 7),
    )
    return (
        fill_missing_days(
            daily_counts.repartition("family"),
            INTERFACE_KEY,
            "forecast_day",
            date_range,
        )
        .withColumns(
            {
                "baseline": sum_inflow(BASELINE_DAYS, interface_window) / BASELINE_DAYS,
                "forecast": sum_inflow(LEVEL_DAYS, interface_window)
                / LEVEL_DAYS
                * (1 + growth)
                * 7
                * weekday_share,
                "has_history": sum_inflow(SEASONALITY_DAYS + 1, interface_window) > 0,
            }
        )
        .filter((day_offset >= 0) & col("has_history"))
        .drop("has_history")
    )
