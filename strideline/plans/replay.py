"""Incremental rescoring and the replay of the daily sync cadence, computed set-based.

Replaying the daily cadence means: take the fetches of each fetch day in
order, stage them first-write-wins, and rescore the days each run touches
from everything staged so far. Because a key's first write is its earliest
``(extracted_at, fetch_id)`` row, the run that stages it is the fetch day of
that row. So what every run wrote can be computed at once: each touched day
sees the staged rows whose staging run is not later than its own, which is a
running sum over a window per user and day instead of one job per fetch day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.functions.time import ntz
from strideline.operators import metrics, normalize, staging
from strideline.plans.parsed import ParsedBatch
from strideline.plans.sync import rescore, sync_batch
from strideline.plans.warehouse import Warehouse

SCORED_COLUMNS = [
    "user_id",
    "date",
    "resting_heart_rate",
    "activities_count",
    "total_distance_km",
    "total_activity_duration_minutes",
    "biological_age",
    "longevity_score",
]


def rescore_from(hr_rows: DataFrame, act_rows: DataFrame, cutoff) -> DataFrame:
    """Metrics of the user-days touched by typed rows extracted at or after ``cutoff``, staging all rows."""
    since = F.col("extracted_at") >= ntz(cutoff)
    touched = (
        hr_rows.where(since)
        .select("user_id", "date")
        .unionByName(
            act_rows.where(since & F.col("start_time").isNotNull()).select("user_id", F.to_date("start_time").alias("date"))
        )
        .distinct()
    )
    hr = staging.stage_heart_rate(hr_rows)
    acts = staging.stage_activities(act_rows)
    return rescore(hr, acts, touched, None).select(*SCORED_COLUMNS)


def rescore_touched_days(raw: DataFrame, cutoff) -> DataFrame:
    """Metrics of the user-days touched by fetches at or after ``cutoff``, from staging over the whole table."""
    return rescore_from(normalize.normalize_heart_rate(raw, dedup=False), normalize.normalize_activities(raw, dedup=False), cutoff)


def daily_sync_replay(raw: DataFrame) -> DataFrame:
    """What each daily run would write, for every fetch day in order; one row per run and touched scored day."""
    return replay_from(normalize.normalize_heart_rate(raw, dedup=False), normalize.normalize_activities(raw, dedup=False))


def replay_from(hr_rows: DataFrame, act_rows: DataFrame) -> DataFrame:
    """The replay from typed heart-rate and activity rows (copies of a fetch may repeat)."""
    run_of = F.to_date("extracted_at")

    touches = (
        hr_rows.select(run_of.alias("batch_date"), "user_id", "date")
        .unionByName(
            act_rows.where(F.col("start_time").isNotNull()).select(
                run_of.alias("batch_date"), "user_id", F.to_date("start_time").alias("date")
            )
        )
        .distinct()
    )
    staged_hr = staging.stage_heart_rate(hr_rows).select(
        "user_id", "date", "resting_heart_rate", run_of.alias("hr_batch")
    )
    staged_acts = (
        staging.stage_activities(act_rows)
        .where(F.col("start_time").isNotNull())
        .select(
            "user_id",
            F.to_date("start_time").alias("date"),
            run_of.alias("batch_date"),
            F.lit(0).alias("is_touch"),
            F.lit(1).alias("n"),
            "distance_meters",
            "duration_seconds",
        )
    )
    touch_rows = touches.select(
        "user_id",
        "date",
        "batch_date",
        F.lit(1).alias("is_touch"),
        F.lit(0).alias("n"),
        F.lit(None).cast("decimal(10,2)").alias("distance_meters"),
        F.lit(None).cast("int").alias("duration_seconds"),
    )
    # Activities staged by a run sort before that run's touches, so each touch
    # sees everything staged up to and including its own run.
    w = (
        Window.partitionBy("user_id", "date")
        .orderBy("batch_date", "is_touch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = staged_acts.unionByName(touch_rows).select(
        "*",
        F.sum("n").over(w).alias("count_so_far"),
        F.sum("distance_meters").over(w).alias("metres_so_far"),
        F.sum("duration_seconds").over(w).alias("seconds_so_far"),
    )
    at_touch = running.where(F.col("is_touch") == 1)
    scored = at_touch.join(staged_hr, ["user_id", "date"]).where(F.col("hr_batch") <= F.col("batch_date"))
    rollup = scored.select(
        "batch_date",
        "user_id",
        "date",
        "resting_heart_rate",
        F.col("count_so_far").cast("int").alias("activities_count"),
        metrics.kilometres(F.col("metres_so_far")).alias("total_distance_km"),
        metrics.minutes(F.col("seconds_so_far")).alias("total_activity_duration_minutes"),
    )
    rate, count = F.col("resting_heart_rate"), F.col("activities_count")
    score = metrics.longevity_score_of(metrics.exact_age_of(rate, count))
    return rollup.select("*", metrics.biological_age_of(rate, count).alias("biological_age"), score.alias("longevity_score"))


def replay_into(raw: DataFrame, warehouse: Warehouse, now, out: str) -> DataFrame:
    """Replay the cadence into an empty ``warehouse`` and record what each run wrote in ``out``.

    The staged heart rate, staged activities and stored metrics end as they
    would after one sync per fetch day. The day of a staged row's
    ``extracted_at`` is the run that staged it, and the last run that touches a
    day has seen all that is staged for it, so the stored metrics follow from
    the staged tables.
    """
    parsed = ParsedBatch(raw.where(F.col("kind").isin("heart_rate", "activities")))
    try:
        hr_rows, act_rows = parsed.normalized("heart_rate"), parsed.activities()
        warehouse.append_new("staged_heart_rate", staging.stage_heart_rate(hr_rows), warehouse.periods_of(raw))
        warehouse.append_new("staged_activities", staging.stage_activities(act_rows, traced=True))
        # One folder per month of runs; each row keeps the run it belongs to.
        runs = replay_from(hr_rows, act_rows).withColumn("batch_month", F.trunc("batch_date", "MM"))
        runs.hint("rebalance", "batch_month").write.partitionBy("batch_month").parquet(out)
    finally:
        parsed.release()
    warehouse.upsert_metrics(metrics.daily_metrics(warehouse.read("staged_heart_rate"), warehouse.read("staged_activities"), now))
    return raw.sparkSession.read.schema(runs.schema).parquet(out).select("batch_date", *SCORED_COLUMNS)


def replay_runs(raw: DataFrame, warehouse: Warehouse, now, out: str) -> DataFrame:
    """Replay the cadence literally: sync each fetch day in order and append what that run wrote to ``out``.

    One sync per fetch day, so the cost grows with the number of days; it is
    meant for replaying a short stretch into a warehouse that is in use, while
    :func:`replay_into` gives the same rows for any stretch in one pass.
    """
    days = sorted(r[0] for r in raw.select(F.to_date("fetched_at").alias("d")).distinct().collect())
    for day in days:
        batch = raw.where(F.to_date("fetched_at") == F.lit(day))
        sync_batch(batch, warehouse, now, summary=False)
        touched = ParsedBatch(batch, keep=False).touched()
        written = warehouse.read("daily_metrics").join(touched, ["user_id", "date"], "left_semi")
        staged = warehouse.read("staged_heart_rate").select("user_id", "date")
        written = written.join(staged, ["user_id", "date"], "left_semi")
        written.select(F.lit(day).alias("batch_date"), *SCORED_COLUMNS).write.mode("append").parquet(out)
    return raw.sparkSession.read.parquet(out).select("batch_date", *SCORED_COLUMNS)
