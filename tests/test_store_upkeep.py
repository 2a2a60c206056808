"""Training load, the log of changed metrics, repaired days and landing compaction, on made-up rows."""

import datetime as dt
import random
import tempfile

import pytest

from strideline import schemas
from strideline.operators import bundles, changes, compaction, metrics, staging, sync_report, training
from strideline.plans import change_log, repair, sync
from strideline.plans.warehouse import Warehouse
from tests.rows import T0, Fetches, activity, golden_fetches

LATER = T0 + dt.timedelta(days=400)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_training_load_equals_a_loop_over_days(spark):
    rng = random.Random(3)
    as_of = dt.date(2025, 1, 1)
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    rows = [(1, None, dt.datetime(2024, 12, 30, 23, 59), 3600), (2, 1, dt.datetime(2024, 12, 31), None), (2, 2, None, 60), (3, 1, midnight(as_of), 60)]
    for user, first in ((4, dt.date(2009, 5, 1)), (5, dt.date(2024, 1, 1))):  # one history is longer than two periods
        span = (as_of - first).days
        rows += [(user, i, midnight(first + dt.timedelta(days=rng.randrange(span))), rng.randint(0, 9000)) for i in range(150)]
    df = spark.createDataFrame(rows, "user_id long, activity_id long, start_time timestamp_ntz, duration_seconds int")
    found = {(r.user_id, r.date): tuple(r)[2:] for r in training.training_load(df, as_of).collect()}

    expected = {}
    for user in (1, 2, 4, 5):
        own = [(s.date(), seconds or 0) for u, _, s, seconds in rows if u == user and s]
        day, fatigue, fitness = min(own)[0], 0.0, 0.0
        while day < as_of:
            minutes = sum(seconds for d, seconds in own if d == day) / 60
            fatigue, fitness = fatigue + (minutes - fatigue) / 7, fitness + (minutes - fitness) / 42
            expected[user, day] = (minutes, fatigue, fitness)
            day += dt.timedelta(days=1)
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in expected)
    assert found[1, dt.date(2024, 12, 31)] == pytest.approx((0, 7.346939, 1.394558), abs=1e-6)


def metrics_store(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-log-"))
    old = [(1, dt.date(2024, 3, 1), 10, None, None, 52, None, 2, None, 61, None, 90, T0), (9, dt.date(2024, 3, 1), None, None, None, 50, None, 0, None, 0, None, 94, T0)]
    types = dict(spark.createDataFrame([], schemas.DAILY_METRICS).dtypes)
    wh.init_metrics(spark.createDataFrame(old, schemas.DAILY_METRICS).fillna(0).selectExpr(*[f"cast({c} AS {t}) AS {c}" for c, t in types.items()]))
    return wh


def scored(spark, raw, now=T0):
    return metrics.daily_metrics(staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw), now)


def without_time(df):
    return rows_of(df.drop("processed_at"))


def test_the_change_log_leads_from_the_old_metrics_to_the_new_and_back(spark):
    wh, raw = metrics_store(spark), golden_fetches().df(spark)
    old = spark.createDataFrame(wh.read("daily_metrics").collect(), schemas.DAILY_METRICS)
    change_log.upsert_logged(wh, scored(spark, raw), T0)
    log = change_log.read_changes(wh)
    first = rows_of(log)
    assert {r[3] for r in first} == {"inserted", "updated"} and not any(r[0] == 9 for r in first)
    assert without_time(changes.replay_changes(old, log)) == without_time(wh.read("daily_metrics"))

    change_log.upsert_logged(wh, scored(spark, raw, LATER), LATER)
    assert rows_of(change_log.read_changes(wh)) == first  # equal values are no change

    more = golden_fetches()
    more.add(1, "activities", "2024-03-02", [activity(900, "2024-03-02 09:00:00", 600, 2000.0)])
    change_log.upsert_logged(wh, scored(spark, more.df(spark), LATER), LATER)
    log = change_log.read_changes(wh)
    assert {r[2] for r in rows_of(log.where("changed_at > '2025-01-01'"))} == {"activities_count", "total_distance_km", "total_activity_duration_minutes", "biological_age"}
    assert without_time(changes.replay_changes(old, log)) == without_time(wh.read("daily_metrics"))
    assert without_time(changes.undo_changes(wh.read("daily_metrics"), log)) == without_time(old)


@pytest.mark.parametrize("stop_at", ["upsert_metrics", "mark"])
def test_a_stopped_upsert_is_completed_and_logged_once(spark, monkeypatch, stop_at):
    wh, whole, raw = metrics_store(spark), metrics_store(spark), golden_fetches().df(spark)
    change_log.upsert_logged(whole, scored(spark, raw), T0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(wh, stop_at, stop)
        with pytest.raises(RuntimeError):
            change_log.upsert_logged(wh, scored(spark, raw), T0)
    change_log.upsert_logged(wh, scored(spark, raw, LATER), LATER)
    assert rows_of(change_log.read_changes(wh)) == rows_of(change_log.read_changes(whole))
    assert without_time(wh.read("daily_metrics")) == without_time(whole.read("daily_metrics"))


def patchy_days():
    """Days whose first fetches lack values that later ones have."""
    f = Fetches()
    for rate in (None, 0, 52, 54):
        f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": rate, "minHeartRate": 40})
    f.add(1, "activities", "2024-03-01", [activity(1, "2024-03-01 07:00:00", 1800, 5000.0)])
    f.add(2, "heart_rate", "2024-03-01", {"restingHeartRate": 0, "maxHeartRate": None})
    f.add(2, "heart_rate", "2024-03-01", {"restingHeartRate": None, "maxHeartRate": 0})
    f.add(3, "heart_rate", "2024-03-02", {"restingHeartRate": 60})
    f.add(3, "heart_rate", "2024-03-02", {"restingHeartRate": 61})
    f.add(1, "sleep", "2024-03-01", {"sleepTimeSeconds": 5})
    f.add(1, "sleep", "2024-03-01", {"sleepTimeSeconds": 6, "sleepScores": {"overall": 80}})
    f.add(1, "daily_stats", "2024-04-01", {"totalSteps": None, "totalDistance": None})
    f.add(1, "daily_stats", "2024-04-01", {"totalSteps": 7, "totalDistance": 12.5, "activeSeconds": None})
    f.rows.append(f.rows[-1])
    return f


REPAIRS = sorted([
    ("stage_heart_rate", 1, dt.date(2024, 3, 1), "resting_heart_rate", 52.0),
    ("stage_heart_rate", 2, dt.date(2024, 3, 1), "max_heart_rate", 0.0),
    ("stage_sleep", 1, dt.date(2024, 3, 1), "sleep_score", 80.0),
    ("stage_daily_stats", 1, dt.date(2024, 4, 1), "total_steps", 7.0),
    ("stage_daily_stats", 1, dt.date(2024, 4, 1), "total_distance_meters", 12.5),
], key=str)


def synced(spark, raw):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-repair-"))
    for table in ("staged_activities", *repair.REPAIRED):
        wh.append_new(table, sync.STAGERS[table](raw))
    return wh


def test_later_fetches_fill_what_the_first_lacked(spark):
    raw = patchy_days().df(spark)
    wh = synced(spark, raw)
    before = {name: rows_of(wh.read(name)) for name in repair.REPAIRED}
    run = lambda now: rows_of(repair.repair_staged_days(wh, raw, now, tempfile.mkdtemp(prefix="run-out-")))
    assert run(LATER) == REPAIRS
    after = {name: rows_of(wh.read(name)) for name in repair.REPAIRED}
    changed = {name: [r[:2] for r, s in zip(before[name], after[name]) if r != s] for name in before}
    assert changed == {"staged_heart_rate": [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 1))], "staged_sleep": [(1, dt.date(2024, 3, 1))],
                       "staged_daily_stats": [(1, dt.date(2024, 4, 1))]}
    rescored = wh.read("daily_metrics").where(f"processed_at = '{LATER}'").select("user_id", "resting_heart_rate", "activities_count", "longevity_score")
    assert rows_of(rescored) == [(1, 52, 1, 94)]
    assert run(LATER) == []


@pytest.mark.parametrize("stop_after", [1, 3])
def test_a_stopped_repair_is_completed_by_the_next(spark, monkeypatch, stop_after):
    raw = patchy_days().df(spark)
    wh, whole = synced(spark, raw), synced(spark, raw)
    out = lambda: tempfile.mkdtemp(prefix="run-out-")
    repair.repair_staged_days(whole, raw, LATER, out())
    swaps = []

    def stop(scratch, swap=wh._swap_in):
        swaps.append(scratch)
        if len(swaps) > stop_after:
            raise RuntimeError("stopped before the swap")
        swap(scratch)

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            repair.repair_staged_days(wh, raw, LATER, out())
    repair.repair_staged_days(wh, raw, LATER, out())
    for name in (*repair.REPAIRED, "daily_metrics"):
        assert rows_of(wh.read(name)) == rows_of(whole.read(name))


def repetitive_fetches():
    rng = random.Random(2)
    f = Fetches()
    sample = {
        "activities": ([activity(1, "2024-03-01 07:00:00", 60, 5.0)], [activity(None, "2024-03-01 07:00:00", 60, 5.0)], [], [7]),
        "heart_rate": ({"restingHeartRate": 50}, {"restingHeartRate": 51}),
        "daily_stats": ({"totalSteps": 1}, {"totalSteps": 2}),
        "sleep": ({"sleepTimeSeconds": 1}, {}),
        "steps": ([1], [2]),
        "stress": ({"averageStressLevel": 20},),
        "body_composition": ({"weight": 70.5},),
    }
    for _ in range(300):
        kind = rng.choice(list(sample))
        payload, error = (None, "500") if rng.random() < 0.1 else (rng.choice(sample[kind]), None)
        f.add(rng.choice([1, 2]), kind, rng.choice(["2024-03-01", "2024-03-02"]), payload, error, fetched_at=T0 + dt.timedelta(minutes=rng.randint(0, 200)))
    f.rows += rng.sample(f.rows, 30)
    return f


def test_compaction_leaves_out_only_repeats_and_changes_no_result(spark):
    f = repetitive_fetches()
    for payload in ("A", "A", "B", "A", "A"):  # not JSON: compared as text all the same
        f.add(7, "sleep", "2024-03-01", payload, raw_text=True)
    raw = f.df(spark)
    redundant = compaction.redundant_fetches(raw)
    found = {r.fetch_id: r.kept_fetch_id for r in redundant.collect()}

    expected, last = {}, {}
    for fetch_id, user, kind, date, _, payload, error in sorted(set(f.rows), key=lambda r: (r[4], r[0])):
        if kind in ("stress", "body_composition"):
            continue
        kept, before = last.get((user, kind, date), (None, None))
        stays = kind == "activities" and error is None and ('"activityId": null' in payload or payload == "[7]")
        if error is None and payload == before and not stays:
            expected[fetch_id] = kept
        else:
            kept = fetch_id
        last[user, kind, date] = (kept, payload)
    assert found == expected and len(found) > 40
    assert sum(r[1] == 7 and r[0] in found for r in f.rows) == 2

    compacted = compaction.without_fetches(raw, redundant)
    assert rows_of(compacted) == sorted({r for r in f.rows if r[0] not in found}, key=str)
    assert compaction.redundant_fetches(compacted).count() == 0
    for result in (*sync.STAGERS.values(), bundles.daily_bundle, sync_report.sync_summary):
        trace = [c for c in result(raw).columns if c in staging.TRACE_COLUMNS]
        assert rows_of(result(compacted).drop(*trace)) == rows_of(result(raw).drop(*trace))
