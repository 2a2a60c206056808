"""Laws of the sync: replays change nothing, late data rescores, streaming equals batch, the replay equals a loop."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strideline import schemas
from strideline.operators import metrics, quality, serving, staging
from strideline.operators.outcomes import payload_outcomes
from strideline.operators.upsert import upsert_daily_metrics
from strideline.plans import replay, sync
from strideline.plans.serving_tables import OVERVIEW, RECENT, ServingTables
from strideline.plans.warehouse import Warehouse
from strideline.streaming import monitor as monitor_mod
from strideline.streaming import sync_stream as stream_mod
from tests.rows import Fetches, activity, wearers

NOW = dt.datetime(2024, 4, 1)
DAY = dt.timedelta(days=1)
T = dt.datetime(2024, 3, 2, 6, 0, 0)


def history() -> Fetches:
    """Three users over four fetch days, with refetches, a late activity, a copy and a broken payload."""
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 52}, fetched_at=T)
    f.add(1, "activities", "2024-03-01", [activity(11, "2024-03-01 07:00:00", 1800, 5000.0)], fetched_at=T)
    f.add(2, "heart_rate", "2024-03-01", {"restingHeartRate": 70}, fetched_at=T + dt.timedelta(minutes=5))
    f.add(2, "stress", "2024-03-01", {"averageStressLevel": 20}, fetched_at=T)
    f.add(1, "heart_rate", "2024-03-02", {"restingHeartRate": 50}, fetched_at=T + DAY)
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 60}, fetched_at=T + DAY)
    f.add(1, "activities", "2024-03-02", [activity(12, "2024-03-02 08:00:00", 1200, 3000.0), activity(None, "2024-03-02 09:00:00", 60, None)],
          fetched_at=T + DAY)
    f.add(2, "activities", "2024-03-02", '[{"activityId": 7', raw_text=True, fetched_at=T + DAY)  # deliberately broken
    f.add(3, "sleep", "2024-03-02", {"sleepTimeSeconds": 100}, fetched_at=T + DAY)
    f.add(1, "activities", "2024-03-01", [activity(11, "2024-03-01 07:00:00", 1800, 5000.0), activity(13, "2024-03-01 18:00:00", 600, 1500.0)],
          fetched_at=T + 3 * DAY)
    f.add(2, "stress", "2024-03-01", {"averageStressLevel": 25}, fetched_at=T + 3 * DAY)
    f.add(3, "heart_rate", "2024-03-02", {"restingHeartRate": 48}, fetched_at=T + 3 * DAY)
    f.rows.append(f.rows[-1])
    f.add(3, "activities", "2024-02-20", [activity(31, "2024-02-20 10:00:00", 3600, 10000.0)], fetched_at=T + 4 * DAY)
    f.add(3, "heart_rate", "2024-02-20", {"restingHeartRate": 45}, fetched_at=T + 4 * DAY)
    return f


def store(spark):
    d = dt.date(2024, 3, 1)
    rows = [(1, d, 8000, None, None, 40, None, 0, None, 0, None, None, dt.datetime(2024, 3, 1)),
            (9, d, None, None, None, 55, None, 1, None, 10, None, None, dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, schemas.DAILY_METRICS)
    return df.withColumn("total_distance_km", F.lit(0).cast("decimal(10,2)")).withColumn("biological_age", F.lit(25).cast("decimal(5,2)"))


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _metric_rows(df):
    return sorted((tuple(r[c] for c in schemas.METRIC_COLUMNS if c != "processed_at") for r in df.collect()), key=_key)


def _table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _expected_metrics(spark, raw):
    hr, acts = staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw)
    return upsert_daily_metrics(store(spark).select(*schemas.METRIC_COLUMNS), metrics.daily_metrics(hr, acts, NOW))


def _warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    wh.init_metrics(store(spark).select(*schemas.METRIC_COLUMNS))
    return wh


@pytest.fixture(scope="module")
def raw(spark):
    return history().df(spark)


def test_batch_equals_definition_and_replay_changes_nothing(spark, raw):
    wh = _warehouse(spark)
    summary = sync.sync_batch(raw, wh, NOW).collect()
    first = {name: _table_rows(wh.read(name)) for name in sync.STAGERS}
    metrics_first = _metric_rows(wh.read("daily_metrics"))
    assert metrics_first == _metric_rows(_expected_metrics(spark, raw))
    assert {(r.user_id, r.date.isoformat()): r.status for r in summary}[(2, "2024-03-02")] == "partial"
    sync.sync_batch(raw, wh, NOW + DAY)
    assert {name: _table_rows(wh.read(name)) for name in sync.STAGERS} == first
    assert _metric_rows(wh.read("daily_metrics")) == metrics_first
    assert wh.read("conform_rejects").count() == 1


def test_late_fetch_rescores_its_day(spark, raw):
    wh = _warehouse(spark)
    early = raw.where(F.col("fetched_at") < T + 2 * DAY)
    sync.sync_batch(early, wh, NOW)
    before = {(r.user_id, r.date.isoformat()): r.activities_count for r in wh.read("daily_metrics").collect()}
    assert before[(1, "2024-03-01")] == 1
    sync.sync_batch(raw.where(F.col("fetched_at") >= T + 2 * DAY), wh, NOW)
    after = {(r.user_id, r.date.isoformat()): r for r in wh.read("daily_metrics").collect()}
    assert after[(1, "2024-03-01")].activities_count == 2
    assert after[(1, "2024-03-01")].resting_heart_rate == 52
    assert after[(1, "2024-03-01")].total_steps == 8000
    assert after[(3, "2024-02-20")].activities_count == 1
    assert (9, "2024-03-01") in after
    assert _metric_rows(wh.read("daily_metrics")) == _metric_rows(_expected_metrics(spark, raw))


def test_replay_equals_a_loop_over_fetch_days(spark, raw):
    wh = _warehouse(spark)
    looped = replay.replay_runs(raw, wh, NOW, tempfile.mkdtemp(prefix="run-replay-") + "/runs")
    looped = [tuple(r) for r in looped.collect()]
    got = [tuple(r) for r in replay.daily_sync_replay(raw).select("batch_date", *replay.SCORED_COLUMNS).collect()]
    assert len(looped) > 0
    assert sorted(got, key=_key) == sorted(looped, key=_key)
    at_once = _warehouse(spark)
    recorded = replay.replay_into(raw, at_once, NOW, tempfile.mkdtemp(prefix="run-replay-") + "/runs")
    assert sorted((tuple(r) for r in recorded.collect()), key=_key) == sorted(looped, key=_key)
    for name in ("staged_heart_rate", "staged_activities"):
        assert _table_rows(at_once.read(name)) == _table_rows(wh.read(name))
    assert _metric_rows(at_once.read("daily_metrics")) == _metric_rows(wh.read("daily_metrics"))


def test_an_interrupted_upsert_is_finished_by_the_next(spark, raw, monkeypatch):
    wh, whole = _warehouse(spark), _warehouse(spark)
    first = metrics.daily_metrics(staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw), NOW)
    later = store(spark).where("user_id = 9").select(*schemas.METRIC_COLUMNS)

    def stop(scratch):
        raise RuntimeError("stopped before the swap")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            wh.upsert_metrics(first)
    whole.upsert_metrics(first)
    for _ in range(2):
        wh.upsert_metrics(later)
        whole.upsert_metrics(later)
        assert _metric_rows(wh.read("daily_metrics")) == _metric_rows(whole.read("daily_metrics"))


def test_rescore_touched_days_matches_full_metrics(spark, raw):
    full = {(r.user_id, r.date): tuple(r[c] for c in replay.SCORED_COLUMNS) for r in
            metrics.daily_metrics(staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw), NOW).collect()}
    for cutoff in [T, T + DAY, T + 3 * DAY, T + 10 * DAY]:
        for r in replay.rescore_touched_days(raw, cutoff).collect():
            assert tuple(r) == full[(r.user_id, r.date)]


def _land(spark, raw, folder, chunks):
    """Write arrival-ordered files, one per fetch day."""
    days = sorted({r[0] for r in raw.select(F.to_date("fetched_at")).distinct().collect()})
    for i, day in enumerate(days[:chunks] if chunks else days):
        raw.where(F.to_date("fetched_at") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing/c{i:04d}")
    return days


def test_streaming_sync_equals_batch_across_restart(spark, raw):
    work = tempfile.mkdtemp(prefix="run-stream-")
    wh = _warehouse(spark)
    st = ServingTables(spark, f"{work}/serving")
    users = wearers(spark, [1, 2, 3, 4])
    days = _land(spark, raw, work, 2)
    stream_mod.refresh_serving(spark, f"{work}/landing/*", wh, st, users, f"{work}/checkpoint", NOW, files_per_trigger=1)
    for i, day in enumerate(days[2:], start=2):
        raw.where(F.to_date("fetched_at") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{work}/landing/c{i:04d}")
    stream_mod.refresh_serving(spark, f"{work}/landing/*", wh, st, users, f"{work}/checkpoint", NOW, files_per_trigger=1)
    assert _metric_rows(wh.read("daily_metrics")) == _metric_rows(_expected_metrics(spark, raw))
    assert _table_rows(wh.read("staged_activities")) == _table_rows(staging.staged_activities_from(raw))
    overview = serving.dashboard_overview(wh.read("daily_metrics"), users)
    assert _table_rows(st.read(OVERVIEW).select(*overview.columns)) == _table_rows(overview)
    recent = serving.recent_activities(wh.read("staged_activities"))
    assert _table_rows(st.read(RECENT).select(*recent.columns)) == _table_rows(recent)


def test_streaming_outcome_counts_equal_batch(spark, raw):
    work = tempfile.mkdtemp(prefix="run-monitor-")
    mon = monitor_mod.OutcomeMonitor(spark, f"{work}/monitor")
    days = _land(spark, raw, work, 2)
    monitor_mod.stream_outcome_counts(spark, f"{work}/landing/*", mon, f"{work}/checkpoint", files_per_trigger=1)
    for i, day in enumerate(days[2:], start=2):
        raw.where(F.to_date("fetched_at") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{work}/landing/c{i:04d}")
    monitor_mod.stream_outcome_counts(spark, f"{work}/landing/*", mon, f"{work}/checkpoint", files_per_trigger=1)
    mon.apply(raw)
    assert _table_rows(mon.counts()) == _table_rows(quality.outcome_counts_by_day(payload_outcomes(raw)).select(*mon.counts().columns))


def test_backfill_touches_only_its_window(spark, raw):
    wh = _warehouse(spark)
    before = {(r.user_id, r.date): tuple(r) for r in wh.read("daily_metrics").collect()}
    users = wearers(spark, [1, 2, 3])
    summary = sync.backfill_sync(raw, users, wh, dt.date(2024, 3, 3), 2, NOW).collect()
    window = {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}
    assert {r.date for r in summary} <= window
    assert {r.date for r in wh.read("staged_heart_rate").collect()} <= window
    after = {(r.user_id, r.date): tuple(r) for r in wh.read("daily_metrics").collect()}
    changed = {k for k in set(before) | set(after) if before.get(k) != after.get(k)}
    assert changed and {d for _, d in changed} <= window
    assert after[(9, dt.date(2024, 3, 1))] == before[(9, dt.date(2024, 3, 1))]
    assert (3, dt.date(2024, 2, 20)) not in after
