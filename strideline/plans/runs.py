"""Jobs that write tables: each runs in a fresh folder under the cluster's shared folder and returns what it wrote.

Every job takes ``(spark, root)`` like the read-only reports. The stored
metrics of ``root`` are the starting state of the metrics table a sync
upserts into; the input tables themselves are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline import schemas
from strideline.functions.time import ntz
from strideline.operators import activity_rollup, bundles, compaction, dashboard, metrics, normalize, outcomes, settings, staging, upkeep, upsert
from strideline.plans import change_log, erasure, repair, replay, reports, sync, tables
from strideline.plans.parsed import ParsedBatch
from strideline.plans.warehouse import Warehouse
from strideline.session import run_dir
from strideline.sources.calendar import DEFAULT_BACKFILL_DAYS

#: Default cut-off of incremental rescoring: fetches from this instant on form the new batch.
RESCORE_CUTOFF = dt.datetime(2024, 12, 1, 0, 0, 0)

#: The account that load tests sync with.
TEST_ACCOUNT = 2999000417


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, job))


def _stage(spark: SparkSession, root: str, table: str) -> DataFrame:
    wh = _warehouse(spark, table)
    raw = tables.raw_fetches(spark, root)
    wh.append_new(table, sync.STAGERS[table](raw), wh.periods_of(raw))
    return wh.read(table)


def stage_activities(spark: SparkSession, root: str) -> DataFrame:
    """Append the first write of every activity to a staged activities table and read it back."""
    return _stage(spark, root, "staged_activities")


def stage_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "staged_heart_rate")


def stage_sleep(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "staged_sleep")


def stage_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "staged_daily_stats")


def stage_stress_log(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "staged_stress_log")


def stage_body_composition_log(spark: SparkSession, root: str) -> DataFrame:
    return _stage(spark, root, "staged_body_composition_log")


def conform_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of rejected payloads and activity elements and read it back."""
    wh = _warehouse(spark, "conform_rejects")
    rejected, out = outcomes.rejected_fetches(tables.raw_fetches(spark, root)), run_dir(spark, "rejected_fetches")
    rejected.write.parquet(out)
    rejected = spark.read.schema(schemas.RAW_FETCHES).parquet(out)
    wh.append_new("conform_rejects", normalize.conform_rejects(rejected), wh.periods_of(rejected))
    return wh.read("conform_rejects").select(*normalize.REJECT_COLUMNS)


def upsert_daily_metrics(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Upsert freshly computed daily metrics into a copy of the stored metrics table and read it back."""
    wh = _warehouse(spark, "upsert_daily_metrics")
    wh.init_metrics(tables.stored_metrics(spark, root))
    wh.upsert_metrics(reports.daily_metrics(spark, root, now))
    return wh.read("daily_metrics")


def sync_batch(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Sync the whole landing table into a fresh warehouse; returns the per user-day summary."""
    wh = _warehouse(spark, "sync_batch")
    wh.init_metrics(tables.stored_metrics(spark, root))
    return sync.sync_batch(tables.raw_fetches(spark, root), wh, now)


def backfill_sync(spark: SparkSession, root: str, as_of=reports.AS_OF, days: int = DEFAULT_BACKFILL_DAYS, now=reports.NOW) -> DataFrame:
    """Sync the trailing ``days`` before ``as_of`` for every wearer; returns the summary of the window."""
    wh = _warehouse(spark, "backfill_sync")
    wh.init_metrics(tables.stored_metrics(spark, root))
    return sync.backfill_sync(tables.raw_fetches(spark, root), tables.wearers(spark, root), wh, as_of, days, now)


def rescore_touched_days(spark: SparkSession, root: str, cutoff=RESCORE_CUTOFF) -> DataFrame:
    """Rescore only the user-days touched by fetches from ``cutoff`` on; the typed rows are computed once."""
    out = run_dir(spark, "rescore_touched_days")
    parsed = ParsedBatch(tables.raw_fetches(spark, root).where(F.col("kind").isin("heart_rate", "activities")))
    try:
        replay.rescore_from(parsed.normalized("heart_rate"), parsed.activities(), cutoff).write.mode("overwrite").parquet(out)
    finally:
        parsed.release()
    return spark.read.parquet(out).select(*replay.SCORED_COLUMNS)


def daily_sync_replay(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Replay all fetches, one fetch day after another, into a fresh warehouse; returns what each run wrote."""
    wh = _warehouse(spark, "daily_sync_replay")
    return replay.replay_into(tables.raw_fetches(spark, root), wh, now, run_dir(spark, "replayed_runs"))


def insight_history(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Write the health-insights history table and read it back."""
    out = run_dir(spark, "insight_history")
    history = metrics.insight_history(tables.stored_metrics(spark, root), now).withColumn("month", F.trunc("date", "MM"))
    history.hint("rebalance", "month").write.partitionBy("month").parquet(out)
    cols = ["user_id", "date", "biological_age", "aging_velocity", "longevity_score", "activity_consistency", "recovery_score", "created_at", "updated_at"]
    return spark.read.parquet(out).select(*cols)


def seed_user_settings(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Write the settings table with exactly one record per user and read it back."""
    out = run_dir(spark, "seed_user_settings")
    seeded = settings.seed_user_settings(tables.sync_settings(spark, root), tables.wearers(spark, root), now)
    seeded.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*settings.SETTINGS_COLUMNS)


def export_snapshot(spark: SparkSession, root: str, target_date=reports.SNAPSHOT_DAY, now=reports.NOW) -> DataFrame:
    """Write one JSON document per user (JSON lines) and read the documents back."""
    out = run_dir(spark, "export_snapshot")
    snap = bundles.export_snapshot(tables.raw_fetches(spark, root), target_date, now)
    snap.write.mode("overwrite").json(out)
    schema = "user_id bigint, extraction_time timestamp_ntz, target_date date, bundle string, recent string"
    return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]").json(out)


def daily_health_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide table of every user's days, partitioned by month, and read it back."""
    out = run_dir(spark, "daily_health_table")
    days = reports.daily_health_table(spark, root)
    days.withColumn("month", F.trunc("date", "MM")).hint("rebalance", "month").write.partitionBy("month").parquet(out)
    return spark.read.parquet(out).select(*days.columns)


def _complete_metrics(parsed: ParsedBatch, wh: Warehouse, now) -> None:
    """Upsert the daily metrics of a batch and fill what they lack from its staged rows, in one rewrite of the months touched."""
    heart_rate = staging.stage_heart_rate(parsed.normalized("heart_rate"))
    stats = staging.stage_daily_stats(parsed.normalized("daily_stats"))
    scored = metrics.daily_metrics(heart_rate, staging.stage_activities(parsed.activities()), now)
    merge = lambda stored, updates: upkeep.fill_days(upsert.upsert_daily_metrics(stored, updates), stats, heart_rate, now)
    wh.merge_days("daily_metrics", scored, merge, wh.periods_of(parsed.batch))


def _metric_fetches(spark: SparkSession, root: str) -> DataFrame:
    return tables.raw_fetches(spark, root).where(F.col("kind").isin("heart_rate", "activities", "daily_stats"))


def complete_stored_metrics(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Upsert the daily metrics, with steps, calories and maximum heart rate filled in from the staged tables."""
    wh = _warehouse(spark, "complete_stored_metrics")
    wh.init_metrics(tables.stored_metrics(spark, root))
    parsed = ParsedBatch(_metric_fetches(spark, root))
    try:
        _complete_metrics(parsed, wh, now)
    finally:
        parsed.release()
    return wh.read("daily_metrics")


def rescore_warehouse(wh: Warehouse, out: str, now) -> DataFrame:
    """Bring the stored ages and scores up to the present formula; what was outdated is written to ``out`` first."""
    upkeep.outdated_days(wh.read("daily_metrics")).write.parquet(out)
    outdated = wh.spark.read.parquet(out)
    fresh = {"biological_age": F.col("new_age"), "longevity_score": F.col("new_score"), "processed_at": ntz(now)}
    wh.upsert_metrics(outdated.withColumns(fresh).select(*schemas.METRIC_COLUMNS), upkeep.replace_days)
    old_age, old_score = F.col("biological_age").alias("old_age"), F.col("longevity_score").alias("old_score")
    return outdated.select("user_id", "date", old_age, "new_age", old_score, "new_score")


def rescore_store(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Rescore a copy of the stored metrics; returns each day that was out of date."""
    wh = _warehouse(spark, "rescore_store")
    wh.init_metrics(tables.stored_metrics(spark, root))
    return rescore_warehouse(wh, run_dir(spark, "outdated_days"), now)


def publish_dashboard(spark: SparkSession, root: str, now=reports.NOW, as_of=reports.AS_OF) -> DataFrame:
    """Sync and complete the stored metrics, stage the activities, and write one dashboard document per wearer."""
    wh = _warehouse(spark, "publish_dashboard")
    wh.init_metrics(tables.stored_metrics(spark, root))
    parsed = ParsedBatch(_metric_fetches(spark, root))
    try:
        _complete_metrics(parsed, wh, now)
        wh.append_new("staged_activities", staging.stage_activities(parsed.activities(), traced=True))
    finally:
        parsed.release()
    documents = dashboard.dashboard_documents(wh.read("daily_metrics"), wh.read("staged_activities"), tables.wearers(spark, root), as_of)
    out = run_dir(spark, "dashboard_documents")
    documents.write.parquet(out)
    return spark.read.parquet(out)


def erase_users(spark: SparkSession, root: str, user_ids=(TEST_ACCOUNT,)) -> DataFrame:
    """Erase users from a stored copy of all tables and from what is staged from them; returns what was removed."""
    wh = _warehouse(spark, "erase_users")
    landed = {name: getattr(tables, name)(spark, root) for name in erasure.LANDED}
    for name, rows in landed.items():
        erasure.keep_landed(wh, name, rows)
    wh.init_metrics(tables.stored_metrics(spark, root))
    parsed = ParsedBatch(landed["raw_fetches"])
    try:
        sync.stage_parsed(parsed, wh)
    finally:
        parsed.release()
    return erasure.erase_users(wh, user_ids)


def active_users_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of the active users per requested date; weeks and months are counted from these alone."""
    out = run_dir(spark, "active_user_summaries")
    activity_rollup.daily_summaries(outcomes.payload_outcomes(tables.raw_fetches(spark, root))).write.parquet(out)
    return activity_rollup.period_counts(spark.read.parquet(out))


def metric_changes(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Upsert the daily metrics into a copy of the stored ones, logging each changed value; returns the log."""
    wh = _warehouse(spark, "metric_changes")
    wh.init_metrics(tables.stored_metrics(spark, root))
    change_log.upsert_logged(wh, reports.daily_metrics(spark, root, now), now)
    return change_log.read_changes(wh)


def repair_staged_days(spark: SparkSession, root: str, now=reports.NOW) -> DataFrame:
    """Stage all fetches, then fill what first fetches lacked and rescore those days; returns each value filled."""
    wh = _warehouse(spark, "repair_staged_days")
    wh.init_metrics(tables.stored_metrics(spark, root))
    raw = tables.raw_fetches(spark, root)
    periods = wh.periods_of(raw)
    for table in ("staged_activities", *repair.REPAIRED):
        wh.append_new(table, sync.STAGERS[table](raw), periods)
    return repair.repair_staged_days(wh, raw, now, run_dir(spark, "late_measures"))


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write the landing table, by kind, without fetches that repeat the one before; returns those left out."""
    out = run_dir(spark, "compact_landing")
    raw = tables.raw_fetches(spark, root)
    compaction.redundant_fetches(raw).write.parquet(f"{out}/redundant")
    redundant = spark.read.parquet(f"{out}/redundant")
    compaction.without_fetches(raw, redundant).hint("rebalance", "kind").write.partitionBy("kind").parquet(f"{out}/raw_fetches.parquet")
    return redundant
