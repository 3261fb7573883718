"""Forecast daily vehicle additions per country, for planning value-set loads."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import (
    all_not_null,
    derive,
    literal,
    aggregate_by,
)
from fleetledger.models.scored import ScoringResult
from fleetledger.sources.scratch import materialize

DAYS_PER_WEEK = 7
HORIZON_DAYS = 14
# Days above this multiple of the median non-zero daily total are treated as bulk loads, not demand.
BULK_LOAD_RATIO = 5


def forecast_additions(
    changes: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> ScoringResult:
    """Forecast each country's daily additions starting at the cutoff and compare them with the actuals."""
    additions = changes.filter(
        f"action = 'I' AND {all_not_null('country', 'vs_value')}"
    )
    additions = additions.filter(
        f"creation_date < {literal(cutoff + timedelta(horizon_days))}"
    )
    day_offset_expr = f"datediff(date(creation_date), {literal(cutoff)}) AS day"
    daily_counts = materialize(
        aggregate_by(
            additions, ["country", day_offset_expr], actual="count(DISTINCT vs_value)"
        )
    )

    last_week = daily_counts.filter(f"day BETWEEN {-DAYS_PER_WEEK} AND -1")
    baseline = last_week.selectExpr(
        "country", f"day + {DAYS_PER_WEEK} AS weekday", "actual AS naive"
    )
    comparison = (
        derive(
            _forecast_by_country(daily_counts.filter("day < 0"), horizon_days),
            weekday=f"day % {DAYS_PER_WEEK}",
        )
        .join(daily_counts, ["country", "day"], "left")
        .join(baseline, ["country", "weekday"], "left")
        .fillna(0, ["actual", "naive"])
    )
    metrics = aggregate_by(
        comparison,
        [],
        actual_additions="sum(actual)",
        absolute_error="sum(abs(actual - forecast))",
        last_week_error="sum(abs(actual - naive))",
    )
    predictions = comparison.selectExpr(
        "country",
        f"date_add({literal(cutoff)}, day) AS forecast_day",
        "actual",
        "forecast",
    )
    return ScoringResult(predictions, metrics.first().asDict())


def _forecast_by_country(history_df: DataFrame, horizon_days: int) -> DataFrame:
    """Return a `forecast` per country and day, where day 0 is the cutoff.

    Per-country counts are small and noisy, so trend and weekly seasonality are fitted on the full
    history of fleet-wide daily totals. The forecast is then allocated by each country's historical share.
    """
    daily_totals = dict(
        aggregate_by(history_df, ["day"], fleet="sum(actual)").collect()
    )
    history = np.zeros(
        math.ceil(-min(daily_totals, default=-1) / DAYS_PER_WEEK) * DAYS_PER_WEEK
    )
    history[list(daily_totals)] = list(daily_totals.values())
    training_mask = training_day_mask(history)
    forecast_ratios = extrapolate_daily_totals(
        history, training_mask, horizon_days
    ) / max(1.0, history[training_mask].sum())

    is_training_day = F.col("day").isin(
        [int(index) - len(history) for index in np.flatnonzero(training_mask)]
    )
    country_totals = history_df.groupBy("country").agg(
        F.sum(F.when(is_training_day, F.col("actual")).otherwise(0)).alias("added")
    )
    country_days = country_totals.select(
        "*", F.posexplode(F.lit(forecast_ratios.tolist())).alias("day", "ratio")
    )
    return country_days.selectExpr("country", "day", "added * ratio AS forecast")


def training_day_mask(history: np.ndarray) -> np.ndarray:
    """Return a mask selecting days from the first addition onward, excluding bulk loads and weeks with no data."""
    is_active = (history.cumsum() > 0) & history.reshape(-1, DAYS_PER_WEEK).any(
        axis=1
    ).repeat(DAYS_PER_WEEK)
    return (
        is_active & (history <= BULK_LOAD_RATIO * np.median(history[history > 0]))
        if is_active.any()
        else is_active
    )


def extrapolate_daily_totals(
    history: np.ndarray, training_mask: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Extrapolate whole weeks of daily totals using a linear trend with multiplicative weekly seasonality."""
    days = np.arange(-len(history), 0)[training_mask]
    totals = history[training_mask]
    weekdays = days % DAYS_PER_WEEK
    weekday_means = np.bincount(weekdays, totals, DAYS_PER_WEEK) / np.maximum(
        1, np.bincount(weekdays, minlength=DAYS_PER_WEEK)
    )
    forecast_days = np.arange(horizon_days)

    seasonal = weekday_means[weekdays]
    nonzero_mask = seasonal > 0
    if nonzero_mask.sum() < 2 * DAYS_PER_WEEK:
        return weekday_means[forecast_days % DAYS_PER_WEEK]
    trend = np.polyfit(
        days[nonzero_mask],
        totals[nonzero_mask] / seasonal[nonzero_mask],
        1,
        w=np.sqrt(seasonal[nonzero_mask]),
    )
    return weekday_means[forecast_days % DAYS_PER_WEEK] * np.maximum(
        0, np.polyval(trend, forecast_days)
    )
