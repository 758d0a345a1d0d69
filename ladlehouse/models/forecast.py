"""Forecast settlement payouts for cash planning.

A restaurant's daily payout is modelled as its recent level times a company-wide weekday seasonality factor. The level
is an exponentially weighted mean over all days since the restaurant's first settlement, with days without sales
counted as 0. The model needs only sums, so no restaurant's time series is ever collected in one place.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import TOTAL_TYPE
from ladlehouse.reports.core import open_core
from ladlehouse.scratch import materialize

logger = logging.getLogger(__name__)

# Weekday factors are shrunk towards 1 by a prior equivalent to this many average weeks.
_WEEKDAY_DAMPING = 4


def forecast_payouts(
    settlements: DataFrame,
    after: date | None = None,
    horizon_days: int = 14,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast each restaurant's `expected_reward` for the days following `after`, by default the last active day.

    `reward_stddev` is the recent standard deviation of daily payouts around the level. Outlier settlements dated after
    the last active day are excluded with a warning.
    """
    daily = settlements.selectExpr(
        "restaurant_id",
        "settlement_date AS day",
        "CAST(restaurant_reward_sum AS double) AS reward",
    )
    daily = materialize(daily)
    daily_totals = (
        daily.groupBy("day")
        .agg(F.count("*").alias("settled"), F.sum("reward").alias("reward"))
        .collect()
    )
    last_day = after or _find_last_active_day(
        {row.day: row.settled for row in daily_totals}
    )
    if not after and (
        excluded_count := sum(row.settled for row in daily_totals if row.day > last_day)
    ):
        logger.warning(
            "%d settlements dated after %s are left out of the forecast",
            excluded_count,
            last_day,
        )
    history, daily_totals = daily.filter(F.col("day") <= last_day), [
        row for row in daily_totals if row.day <= last_day
    ]
    weekday_totals = [
        sum(row.reward for row in daily_totals if row.day.weekday() == weekday)
        for weekday in range(7)
    ]
    factors = _compute_weekday_factors(
        weekday_totals,
        min((row.day for row in daily_totals), default=last_day),
        last_day,
    )
    weekday_factor = F.get(F.lit(factors), F.weekday("day"))

    decay = 0.5 ** (1 / half_life_days)
    age = F.datediff(F.lit(last_day), "day")
    weight = F.pow(decay, age)
    deseasonalized = F.col("reward") / weekday_factor
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    levels = history.groupBy("restaurant_id").agg(
        (F.sum(weight * deseasonalized) / total_weight).alias("level"),
        (F.sum(weight * deseasonalized * deseasonalized) / total_weight).alias(
            "mean_square"
        ),
    )
    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(horizon_days))
    )
    stddev = F.expr("sqrt(greatest(mean_square - level * level, 0))")
    return levels.withColumn("day", F.explode(forecast_dates)).select(
        "restaurant_id",
        F.col("day").alias("forecast_date"),
        (F.col("level") * weekday_factor).cast(TOTAL_TYPE).alias("expected_reward"),
        (stddev * weekday_factor).cast(TOTAL_TYPE).alias("reward_stddev"),
    )


def _find_last_active_day(daily_counts: Mapping[date, int]) -> date:
    """Return the last day whose daily and trailing 14-day settlement counts both reach 25% of their medians."""
    if not daily_counts:
        return date.today()
    rolling_counts = {
        day: sum(daily_counts.get(day - timedelta(lag), 0) for lag in range(14))
        for day in daily_counts
    }
    daily_median = median(daily_counts.values())
    rolling_median = median(rolling_counts.values())
    active_days = (
        day
        for day in daily_counts
        if 4 * daily_counts[day] >= daily_median
        and 4 * rolling_counts[day] >= rolling_median
    )
    return max(active_days, default=max(daily_counts))


def _compute_weekday_factors(
    weekday_totals: list[float], first_day: date, last_day: date
) -> list[float]:
    num_days = (last_day - first_day).days + 1
    daily_mean = sum(weekday_totals) / num_days
    if not daily_mean:
        return [1.0] * 7
    weekday_counts = [
        len(range((weekday - first_day.weekday()) % 7, num_days, 7))
        for weekday in range(7)
    ]
    return [
        (total / daily_mean + _WEEKDAY_DAMPING) / (count + _WEEKDAY_DAMPING)
        for total, count in zip(weekday_totals, weekday_counts, strict=True)
    ]


def forecast_restaurant_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each restaurant's daily settlement payout for the two weeks after the last active day."""
    return forecast_payouts(open_core(spark, folder).settlements)
