"""Merged training time, stress episodes, payload drift, sync gaps and erasure, against plain versions on made-up rows."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from strideline import schemas
from strideline.operators import activity_rollup, analysis, drift, episodes, staging
from strideline.plans import erasure, sync
from strideline.plans.parsed import ParsedBatch
from strideline.plans.warehouse import TABLES, Warehouse
from tests.rows import T0, Fetches, activity, golden_fetches, wearers

START = dt.datetime(2024, 1, 30, 22, 0, 0)


def test_merged_time_equals_a_second_by_second_count(spark):
    rng = random.Random(4)
    rows = []
    for user in (1, 2, None):
        for i in range(120):
            begin = START + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40))
            rows.append((user, i, begin, rng.choice([0, 60, 600, 5400, 90_000])))
    rows += [(3, 1, dt.datetime(2024, 3, 1, 7), 3600), (3, 2, dt.datetime(2024, 3, 1, 7, 30), 2400), (3, None, dt.datetime(2024, 3, 1, 8, 10), 600)]
    rows += [(4, 1, None, 60), (4, 2, START, None), (5, 1, START, 60), (5, 2, START + dt.timedelta(seconds=60), 60), (5, 2, START, 60)]
    df = spark.createDataFrame(rows, "user_id long, activity_id long, start_time timestamp_ntz, duration_seconds int")
    found = {(r.user_id, r.date): tuple(r)[2:] for r in episodes.merged_activity_time(df).collect()}

    expected = {}
    for user in {r[0] for r in rows}:
        own = sorted((b, b + dt.timedelta(seconds=s), s) for u, _, b, s in rows if u == user and b and s)
        blocks = []
        for begin, end, seconds in own:
            if blocks and begin < blocks[-1][1]:
                blocks[-1][1] = max(blocks[-1][1], end)
                blocks[-1][2].append(seconds)
            else:
                blocks.append([begin, end, [seconds]])
        for begin, end, held in blocks:
            n, b, active, repeated = expected.get((user, begin.date()), (0, 0, 0, 0))
            length = int((end - begin).total_seconds())
            expected[user, begin.date()] = (n + len(held), b + 1, active + length, repeated + sum(held) - length)
    assert found == expected
    assert found[3, dt.date(2024, 3, 1)] == (3, 2, 4800, 1800)
    assert found[5, START.date()] == (3, 2, 120, 60)


def test_latest_weigh_in_equals_a_search_through_all(spark):
    rng = random.Random(8)
    day = lambda n: dt.date(2023, 12, 1) + dt.timedelta(days=n)
    log = [(u, day(rng.randint(0, 300)), *[rng.choice([None, float(i), 70.5]) for i in range(8)], START + dt.timedelta(hours=n)) for n, u in enumerate([1, 2, 2] * 12)]
    acts = [(rng.choice([1, 2, 3]), i, dt.datetime.combine(day(rng.randint(-5, 320)), dt.time(rng.randint(0, 23)))) for i in range(200)]
    acts += [(1, None, START), (1, 900, None)]
    activities = spark.createDataFrame(acts, "user_id long, activity_id long, start_time timestamp_ntz")
    body = spark.createDataFrame(log, schemas.STAGED_BODY_COMPOSITION)
    at = {c: i for i, c in enumerate(body.columns)}
    expected = []
    for user, activity_id, start in acts:
        if activity_id is None:
            continue
        seen = [r for r in log if start and r[0] == user and r[1] <= start.date() and r[at["weight_kg"]] is not None]
        best = max(seen, key=lambda r: (r[1], r[at["extracted_at"]]), default=None)
        state = [best[1], (start.date() - best[1]).days, *[best[at[c]] for c in ("weight_kg", "body_fat_percentage", "muscle_mass_kg")]] if best else [None] * 5
        expected.append((user, activity_id, start, *state))
    found = analysis.body_state_by_activity(activities, body)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_active_users_count_once_a_period(spark):
    days = [dt.date(2024, 1, 29) + dt.timedelta(days=i) for i in range(10)]  # a Monday
    rows = [(u, d, "ok" if u % 2 else "empty") for i, d in enumerate(days) for u in range(i * 5, i * 5 + 40)] + [(999, days[0], "error")]
    rows += [(u, dt.date(2024, 5, 1), "ok") for u in range(20_000)]
    summaries = activity_rollup.daily_summaries(spark.createDataFrame(rows * 2, "user_id long, date date, outcome string"))
    found = {(r.period, r.start_date): r.users for r in activity_rollup.period_counts(summaries).collect()}
    assert abs(found.pop(("month", dt.date(2024, 5, 1))) / 20_000 - 1) < 0.02 and found.pop(("week", dt.date(2024, 4, 29)))
    assert found == {("week", days[0]): 70, ("week", days[7]): 50, ("month", dt.date(2024, 1, 1)): 50, ("month", dt.date(2024, 2, 1)): 70}


def ms(time):
    return int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_stress_episodes_equal_a_walk_through_the_readings(spark):
    rng = random.Random(5)
    f = Fetches()
    series = {}
    for user in (1, 2):
        for fetch in range(12):
            readings = []
            for _ in range(60):
                time = START + dt.timedelta(minutes=10 * rng.randint(0, 6000))
                readings.append([ms(time), rng.choice([-2, -1, 20, 75, 76, 90])])
                series[user, readings[-1][0]] = readings[-1][1]
            f.add(user, "stress", "2024-02-01", {"averageStressLevel": 3, "stressValuesArray": readings})
    f.rows.append(f.rows[-1])
    odd = [["x", 90], [1.5, 90], [ms(START)], 7, None, [ms(START), None], [ms(START), 99, "more"], [10**18, 99]]
    f.add(3, "stress", "2024-02-01", {"averageStressLevel": 3, "stressValuesArray": odd})
    for values in ("none", None, {}):
        f.add(4, "stress", "2024-02-01", {"averageStressLevel": 3, "stressValuesArray": values})
    f.add(4, "stress", "2024-02-01", {"averageStressLevel": "much", "stressValuesArray": [[ms(START), 99]]})
    found = sorted(map(tuple, episodes.stress_episodes(f.df(spark)).collect()))

    expected = [(3, START, START, 1, 99)]
    for user in (1, 2):
        run, before = [], None
        for time, level in [*sorted((t, v) for (u, t), v in series.items() if u == user and v >= 0), (10**15, 99)]:
            if run and (level < 76 or time - before > 3_600_000):
                at = [dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t) for t in (run[0][0], run[-1][0])]
                expected.append((user, *at, len(run), max(v for _, v in run)))
                run = []
            if level >= 76:
                run.append((time, level))
            before = time
    assert found == sorted(expected) and len(found) > 50


def test_drift_lists_fields_that_come_go_and_change(spark):
    f = Fetches()
    month = lambda m: dt.datetime(2024, m, 3)
    f.add(1, "sleep", "2024-01-01", {"a": 1, "b": {"c": [1, "x"]}, "gone": True, "n": None}, fetched_at=month(1))
    f.add(1, "sleep", "2024-01-01", {"a": 2.5}, fetched_at=month(1))
    f.add(1, "sleep", "2024-01-01", "[broken", raw_text=True, fetched_at=month(2))  # no valid payload in this month
    f.add(1, "sleep", "2024-01-01", None, error="429", fetched_at=month(2))
    f.add(1, "sleep", "2024-01-01", {"a": 1, "b": {"c": [{"d.e": "x"}]}}, fetched_at=month(4))
    f.rows.append(f.rows[-1])
    f.add(1, "sleep", "2024-01-01", {"a": "1", "b": {"c": []}, "n": None}, fetched_at=month(4))
    f.add(1, "steps", "2024-01-01", [1], fetched_at=month(4))
    f.add(1, "steps", "2024-01-01", "null", raw_text=True, fetched_at=month(5))
    april, may = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    found = sorted(tuple(r) for r in drift.payload_schema_drift(f.df(spark)).collect())
    assert found == sorted([
        ("sleep", april, "$.a", "retyped", ["number"], ["number", "string"]),
        ("sleep", april, "$.b.c[]", "retyped", ["number", "string"], ["object"]),
        ("sleep", april, "$.b.c[].d.e", "appeared", [], ["string"]),
        ("sleep", april, "$.gone", "vanished", ["boolean"], []),
        ("steps", may, "$", "vanished", ["list"], []),
        ("steps", may, "$[]", "vanished", ["number"], []),
    ])


def _filled(spark):
    f = golden_fetches()
    f.add(1, "stress", "2024-03-01", {"averageStressLevel": 20})
    f.add(1, "sleep", "2024-04-01", "[broken", raw_text=True)
    f.add(2, "sleep", "2024-03-01", {"sleepTimeSeconds": 5})
    f.rows.append(f.rows[-1])
    raw = f.df(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-erase-"))
    erasure.keep_landed(wh, "raw_fetches", raw)
    erasure.keep_landed(wh, "account_fetches", spark.createDataFrame([], schemas.ACCOUNT_FETCHES))
    erasure.keep_landed(wh, "wearers", wearers(spark, [1, 2, 3, 4]))
    settings = [(1, 1, True, "daily", T0, T0), (2, None, True, "daily", T0, T0)]
    erasure.keep_landed(wh, "sync_settings", spark.createDataFrame(settings, schemas.SYNC_SETTINGS))
    sync.sync_batch(raw, wh, T0, summary=False)
    return wh


def _rows(wh):
    tables = {name: erasure.stored_rows(wh, name) for name in (*erasure.LANDED, *TABLES)}
    return {name: sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=str) for name, df in tables.items()}, {n: sorted(df.columns).index("user_id") for n, df in tables.items()}


def test_erased_users_are_gone_and_all_others_stay(spark):
    wh = _filled(spark)
    before, at = _rows(wh)
    report = {r.table_name: (r.removed_rows, r.kept_rows) for r in erasure.erase_users(wh, [1, 1, 77]).collect()}
    after, _ = _rows(wh)
    assert after == {name: [r for r in rows if r[at[name]] != 1] for name, rows in before.items()}
    assert set(report) == {"raw_fetches", "account_fetches", "wearers", "sync_settings", "daily_metrics_store"}
    assert report["wearers"] == (1, 3) and report["sync_settings"] == (1, 1) and report["account_fetches"] == (0, 0)
    assert all(sum(report[name]) == len(before[name]) for name in erasure.LANDED)
    for users in ([1], []):
        assert all(r.removed_rows == 0 for r in erasure.erase_users(wh, users).collect())
    assert _rows(wh)[0] == after


@pytest.mark.parametrize("stop_after", [0, 6])
def test_a_stopped_erasure_is_finished_by_the_next(spark, monkeypatch, stop_after):
    wh = _filled(spark)
    before, at = _rows(wh)
    swaps = []

    def stop(scratch, swap=wh._swap_in):
        swaps.append(scratch)
        if len(swaps) > stop_after:
            raise RuntimeError("stopped before the swap")
        swap(scratch)

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            erasure.erase_users(wh, [1])
    erasure.erase_users(wh, [3])
    assert _rows(wh)[0] == {name: [r for r in rows if r[at[name]] not in (1, 3)] for name, rows in before.items()}
