"""Upkeep of the stored daily metrics: filling measures from staged tables, and rescoring after a change of formula."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline import schemas
from strideline.functions.time import ntz
from strideline.operators.metrics import biological_age_of, exact_age_of, longevity_score_of

#: Stored measures that scoring leaves empty and daily stats provide.
FROM_DAILY_STATS = ["total_steps", "total_calories", "active_calories"]


def replace_days(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``updates`` in place of those of the same user and day."""
    kept = stored.join(updates.select("user_id", "date"), ["user_id", "date"], "left_anti")
    return kept.select(*schemas.METRIC_COLUMNS).unionByName(updates.select(*schemas.METRIC_COLUMNS))


def fill_days(metrics: DataFrame, daily_stats: DataFrame, heart_rate: DataFrame, now) -> DataFrame:
    """``metrics`` with steps, calories and maximum heart rate taken from the staged tables.

    A missing or NULL staged value leaves the stored one; days that are not
    stored are not added. ``processed_at`` becomes ``now`` where a value changes.
    """
    staged = {c: f"staged_{c}" for c in [*FROM_DAILY_STATS, "max_heart_rate"]}
    stats = daily_stats.select("user_id", "date", *[F.col(c).alias(staged[c]) for c in FROM_DAILY_STATS])
    rates = heart_rate.select("user_id", "date", F.col("max_heart_rate").alias(staged["max_heart_rate"]))
    joined = metrics.join(stats, ["user_id", "date"], "left").join(rates, ["user_id", "date"], "left")
    changed = F.lit(False)
    for column, new in staged.items():
        changed = changed | (F.col(new).isNotNull() & ~F.col(new).eqNullSafe(F.col(column)))
    filled = {column: F.coalesce(new, column) for column, new in staged.items()}
    processed = F.when(changed, ntz(now)).otherwise(F.col("processed_at"))
    return joined.withColumns({**filled, "processed_at": processed}).select(*schemas.METRIC_COLUMNS)


def outdated_days(metrics: DataFrame) -> DataFrame:
    """Stored days whose age or score differs from today's formula, with ``new_age`` and ``new_score``."""
    rate, count = F.col("resting_heart_rate"), F.col("activities_count")
    scored = metrics.select("*", biological_age_of(rate, count).alias("new_age"), longevity_score_of(exact_age_of(rate, count)).alias("new_score"))
    return scored.where(~F.col("biological_age").eqNullSafe(F.col("new_age")) | ~F.col("longevity_score").eqNullSafe(F.col("new_score")))
