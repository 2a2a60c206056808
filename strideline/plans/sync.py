"""The sync job: stage landed payloads, rescore the days they touch, upsert stored metrics.

One call processes one batch of landed fetches, whatever its size: a day, a
backfill window, a stream micro-batch, or the whole landing table. Every step
is set-based over all users and days at once, and every write is replay-safe,
so running the same batch twice changes nothing but ``processed_at``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.operators import metrics, staging
from strideline.operators.serving import trailing_window
from strideline.operators.sync_report import summary_from
from strideline.plans.parsed import ParsedBatch
from strideline.plans.warehouse import Warehouse
from strideline.session import run_dir
from strideline.sources.calendar import backfill_dates

#: Staging table -> how a batch of landed fetches becomes its rows.
STAGERS = {
    "staged_activities": partial(staging.staged_activities_from, traced=True),
    "staged_heart_rate": staging.staged_heart_rate_from,
    "staged_sleep": staging.staged_sleep_from,
    "staged_daily_stats": staging.staged_daily_stats_from,
    "staged_stress_log": staging.staged_stress_log_from,
    "staged_body_composition_log": staging.staged_body_composition_log_from,
}


def touched_days(batch: DataFrame) -> DataFrame:
    """The ``(user_id, date)`` pairs a batch can change: days of heart-rate rows and start days of accepted activities."""
    return ParsedBatch(batch, keep=False).touched()


def rescore(heart_rate: DataFrame, activities: DataFrame, touched: DataFrame, now) -> DataFrame:
    """Daily metrics of the touched days only, from the full staged tables."""
    hr = heart_rate.join(touched, ["user_id", "date"], "left_semi")
    return metrics.daily_metrics(hr, _activities_on(activities, touched), now)


def _activities_on(activities: DataFrame, touched: DataFrame) -> DataFrame:
    days = activities.where(F.col("start_time").isNotNull()).withColumn("date", F.to_date("start_time"))
    return days.join(touched, ["user_id", "date"], "left_semi").drop("date")


def stage_parsed(parsed: ParsedBatch, warehouse: Warehouse) -> None:
    """Append the first writes of a typed batch to the six staging tables and its rejects to the quarantine."""
    # Every date-keyed staging row carries its fetch's requested date, so the
    # batch's requested dates bound the partitions all six appends touch.
    periods = warehouse.periods_of(parsed.batch)
    warehouse.append_new("staged_activities", staging.stage_activities(parsed.activities(), traced=True))
    warehouse.append_new("staged_heart_rate", staging.stage_heart_rate(parsed.normalized("heart_rate")), periods)
    warehouse.append_new("staged_sleep", staging.stage_sleep(parsed.normalized("sleep")), periods)
    warehouse.append_new("staged_daily_stats", staging.stage_daily_stats(parsed.normalized("daily_stats")), periods)
    warehouse.append_new("staged_stress_log", staging.stage_stress_log(parsed.normalized("stress")), periods)
    warehouse.append_new("staged_body_composition_log", staging.stage_body_composition_log(parsed.normalized("body_composition")), periods)
    warehouse.append_new("conform_rejects", parsed.rejects(), periods)


def sync_batch(batch: DataFrame, warehouse: Warehouse, now, restrict_to: DataFrame | None = None, summary: bool = True):
    """Stage ``batch``, quarantine its rejects, rescore touched days and upsert them; return the sync summary.

    The batch is typed once and its typed rows are kept while the sync runs.
    ``restrict_to`` (pairs of ``user_id`` and ``date``) limits which days may
    be rescored, as a backfill window does. With ``summary`` false nothing is
    returned (a stream's micro-batches need no report).
    """
    parsed = ParsedBatch(batch)
    try:
        stage_parsed(parsed, warehouse)
        touched = parsed.touched()
        if restrict_to is not None:
            touched = touched.join(restrict_to.select("user_id", "date"), ["user_id", "date"], "left_semi")
        stored = [warehouse.read_touched(name, touched) for name in ("staged_heart_rate", "staged_activities")]
        updates = rescore(*stored, touched, now)
        warehouse.upsert_metrics(updates)
        if not summary:
            return None
        report, path = summary_from(parsed.outcomes(), parsed.activities()), run_dir(warehouse.spark, "sync_report")
        report.write.parquet(path)
        return warehouse.spark.read.schema(report.schema).parquet(path)
    finally:
        parsed.release()


def backfill_batch(raw: DataFrame, wearers: DataFrame, as_of, days: int) -> tuple[DataFrame, DataFrame]:
    """The fetches of the trailing ``days`` before ``as_of`` for every wearer, and that window's pairs."""
    window = backfill_dates(wearers, as_of, days)
    span = trailing_window(as_of, days)
    raw = raw.where(F.col("date").between(*map(F.lit, span)) if span else F.lit(False))  # reaches the scan, unlike the join
    return raw.join(window, ["user_id", "date"], "left_semi"), window


def backfill_sync(raw: DataFrame, wearers: DataFrame, warehouse: Warehouse, as_of, days: int, now) -> DataFrame:
    """Sync the trailing window of every wearer, as the daily run (``days=1``) or a manual backfill does."""
    batch, window = backfill_batch(raw, wearers, as_of, days)
    return sync_batch(batch, warehouse, now, restrict_to=window)
