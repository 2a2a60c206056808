"""Rows that once slipped through: odd JSON texts, copies, extreme values. All payloads are made up for the tests."""

import datetime as dt
import json

from strideline import schemas
from strideline.functions.json import accept_repeated_keys
from strideline.operators import bundles, metrics, normalize, quality, serving, staging
from strideline.plans import sync
from strideline.plans.serving_tables import OVERVIEW, RECENT, ServingTables
from strideline.plans.warehouse import Warehouse
from strideline.sources.landing import select_payloads
from tests.rows import Fetches, activity, wearers

NOW = dt.datetime(2025, 1, 1)


def test_only_one_complete_value_is_valid_json(spark):
    accept_repeated_keys(spark)
    texts = {'{"a":1}': True, '{"a":1}]': False, "[1,2]]": False, '{"a":1}] x': False, '{"a":1}}': False, '{"a":1},{"b":2}': False,
             '1,"b":2': False, '{"a":1,"a":2}': True, "null": True, "[]": True, "": False, '{"a":': False}
    f = Fetches()
    ids = {f.add(1, "steps", "2024-03-01", text, raw_text=True): ok for text, ok in texts.items()}
    rows = select_payloads(f.df(spark), ["steps"], "2024-01-01", "2024-12-31").collect()
    assert {r.fetch_id: r.parsed_ok for r in rows} == ids


def test_broken_heart_rate_is_quarantined_not_staged(spark):
    f = Fetches()
    bad = f.add(1, "heart_rate", "2024-03-01", '{"restingHeartRate": 50}]', raw_text=True)
    good = f.add(1, "heart_rate", "2024-03-02", '{"restingHeartRate": 50}', raw_text=True)
    assert [r.fetch_id for r in normalize.normalize_heart_rate(f.df(spark)).collect()] == [good]
    assert [(r.fetch_id, r.reason) for r in normalize.conform_rejects(f.df(spark)).collect()] == [(bad, "malformed")]


def test_start_time_with_a_line_break_is_rejected(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", [activity(1, "2024-03-01 07:00:00\n", 60, 1.0), activity(2, "2024-03-01 07:00:00", 60, 1.0)])
    assert [r.activity_id for r in normalize.normalize_activities(f.df(spark)).collect()] == [2]


def test_snapshot_fills_five_activities_past_a_non_object(spark):
    f = Fetches()
    f.add(1, "activity_list", "2024-03-01", ["x", *[activity(i, "2024-03-01 07:00:00", 60, 1.0) for i in range(8)]])
    row = bundles.export_snapshot(f.df(spark), "2024-03-01", NOW).first()
    assert [a["id"] for a in json.loads(row.recent)] == [0, 1, 2, 3, 4]


def test_extreme_values_of_one_user_keep_the_job_alive(spark):
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 50000})
    f.add(2, "heart_rate", "2024-03-01", {"restingHeartRate": 50})
    f.add(1, "activities", "2024-03-01", [activity(i, "2024-03-01 07:00:00", 2_000_000_000, 1.0) for i in range(80)])
    raw = f.df(spark)
    rows = metrics.daily_metrics(staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw), NOW).collect()
    found = {r.user_id: r for r in rows}
    assert found[1].longevity_score == 70 and found[1].biological_age is None
    assert found[2].longevity_score == 94


def test_start_text_does_not_depend_on_the_session_zone(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-10", [activity(1, "2024-03-10 02:30:00", 60, 1.0)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert serving.recent_activities(staging.staged_activities_from(f.df(spark))).first().start_time == "2024-03-10T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sync_quarantines_copies_once_and_keeps_activities_without_id(spark, tmp_path):
    f = Fetches()
    bad = f.add(1, "heart_rate", "2024-03-01", "[", raw_text=True)
    f.rows.append(f.rows[-1])
    batches = []
    when = dt.datetime(2024, 3, 2)
    for _ in range(2):  # two fetches of the same time and content
        g = Fetches()
        g.next_id = 10 + len(batches)
        g.add(1, "activities", "2024-03-01", [activity(None, "2024-03-01 07:00:00", 60, 1.0)], fetched_at=when)
        batches.append(g)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for batch in (f, *batches, batches[0]):  # the last one is a replay
        sync.sync_batch(batch.df(spark), wh, NOW, summary=False)
    assert [r.fetch_id for r in wh.read("conform_rejects").collect()] == [bad]
    assert wh.read("staged_activities").count() == 2


def test_serving_refresh_without_activities_and_for_users_off_the_roster(spark, tmp_path):
    wh, tables, roster = Warehouse(spark, str(tmp_path / "wh")), ServingTables(spark, str(tmp_path / "serving")), wearers(spark, [1, 3])
    tables.init_if_missing(roster, wh)
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 50})
    g = Fetches()
    g.next_id = 5
    g.add(2, "activities", "2024-03-02", [activity(7, "2024-03-02 07:00:00", 60, 1.0)])
    for batch in (f, g):
        sync.sync_batch(batch.df(spark), wh, NOW, summary=False)
        tables.refresh(batch.df(spark).select("user_id"), roster, wh)
    assert [r.user_id for r in tables.read(RECENT).collect()] == [2]
    assert sorted(r.user_id for r in tables.read(OVERVIEW).collect()) == [1, 3]


def test_backfill_reads_only_its_days(spark, tmp_path):
    Fetches().df(spark).write.parquet(str(tmp_path / "raw"))
    raw = spark.read.schema(schemas.RAW_FETCHES).parquet(str(tmp_path / "raw"))
    batch, _ = sync.backfill_batch(raw, wearers(spark, [1]), "2024-03-08", 7)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-03-01)" in plan and "LessThanOrEqual(date,2024-03-07)" in plan


def test_active_users_count_each_user_once_a_day(spark):
    day = dt.date(2024, 3, 1)
    rows = spark.createDataFrame([(day, 1, "ok"), (day, 1, "empty"), (day, 2, "ok"), (day, 3, "error")], "date date, user_id long, outcome string")
    assert [(r.date, r.users) for r in quality.approx_daily_active_users(rows).collect()] == [(day, 2)]
