"""Edge cases of the payload rules, staging, upsert, levels, insight thresholds and bundles."""

import datetime as dt
from decimal import Decimal

from strideline import schemas
from strideline.operators import bundles, normalize, outcomes, serving, staging
from strideline.operators.upsert import upsert_daily_metrics
from strideline.sources.calendar import backfill_dates
from tests.rows import Fetches, wearers


def _acts(spark, payload, raw_text=False):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", payload, raw_text=raw_text)
    return f.df(spark)


def test_missing_keys_take_defaults(spark):
    (row,) = normalize.normalize_activities(_acts(spark, [{"activityId": 1}])).collect()
    assert (row.activity_type, row.activity_name, row.start_time) == ("unknown", "Activity", None)
    assert (row.duration_seconds, row.distance_meters, row.calories, row.avg_speed, row.elevation_gain) == (0, Decimal("0.00"), 0, Decimal("0.000"), Decimal("0.00"))
    assert (row.avg_heart_rate, row.max_heart_rate) == (None, None)


def test_explicit_nulls_stay_null(spark):
    (row,) = normalize.normalize_activities(_acts(spark, [{"activityId": 2, "activityName": None, "distance": None}])).collect()
    assert row.activity_name is None and row.distance_meters is None


def test_fractions_round_half_away_from_zero(spark):
    (row,) = normalize.normalize_activities(_acts(spark, [{"activityId": 3, "duration": 1800.5, "distance": 10.005}])).collect()
    assert row.duration_seconds == 1801 and row.distance_meters == Decimal("10.01")


def test_bad_activity_type_rejects_only_that_element(spark):
    raw = _acts(spark, [{"activityId": 4, "activityType": None}, {"activityId": 5}])
    assert [r.activity_id for r in normalize.normalize_activities(raw).collect()] == [5]
    rejects = normalize.conform_rejects(raw).collect()
    assert [(r.position, r.reason) for r in rejects] == [(0, "malformed")]
    assert [r.outcome for r in outcomes.payload_outcomes(raw).collect()] == ["error"]


def test_start_time_shapes(spark):
    raw = _acts(spark, [{"activityId": 6, "startTimeLocal": "2024-03-01"}, {"activityId": 7, "startTimeLocal": ""},
                        {"activityId": 8, "startTimeLocal": "2024-02-30 10:00:00"}, {"activityId": 9, "startTimeLocal": "2024-03-01 23:59:59"}])
    kept = {r.activity_id: r.start_time for r in normalize.normalize_activities(raw).collect()}
    assert kept == {7: None, 9: dt.datetime(2024, 3, 1, 23, 59, 59)}


def test_out_of_range_and_too_long(spark):
    raw = _acts(spark, [{"activityId": 10, "duration": 3e10}, {"activityId": 11, "activityName": "x" * 256},
                        {"activityId": 12, "activityName": "é" * 255}, {"activityId": 13, "calories": "many"}])
    reasons = {r.position: r.reason for r in normalize.conform_rejects(raw).collect()}
    assert reasons == {0: "out_of_range", 1: "too_long", 3: "malformed"}
    assert [r.activity_id for r in normalize.normalize_activities(raw).collect()] == [12]


def test_broken_and_trailing_json(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", '[{"activityId": 1}', raw_text=True)  # deliberately truncated text
    f.add(1, "heart_rate", "2024-03-01", '{"restingHeartRate": 50} x', raw_text=True)  # deliberately trailing junk
    raw = f.df(spark)
    assert normalize.normalize_activities(raw).count() == 0
    assert normalize.normalize_heart_rate(raw).count() == 0
    assert {r.reason for r in normalize.conform_rejects(raw).collect()} == {"malformed"}
    assert {r.outcome for r in outcomes.payload_outcomes(raw).collect()} == {"error"}


def test_heart_rate_empty_and_foreign_keys(spark):
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {})
    f.add(1, "heart_rate", "2024-03-02", None, raw_text=True)
    f.add(1, "heart_rate", "2024-03-03", "null", raw_text=True)
    f.add(1, "heart_rate", "2024-03-04", {"other": 1})
    raw = f.df(spark)
    rows = normalize.normalize_heart_rate(raw).collect()
    assert [(r.date.isoformat(), r.resting_heart_rate) for r in rows] == [("2024-03-04", None)]
    got = {r.date.isoformat(): r.outcome for r in outcomes.payload_outcomes(raw).collect()}
    assert got == {"2024-03-01": "empty", "2024-03-02": "error", "2024-03-03": "empty", "2024-03-04": "ok"}


def test_sleep_list_and_bad_levels(spark):
    f = Fetches()
    f.add(1, "sleep", "2024-03-01", [{"sleepTimeSeconds": 100}, {"sleepTimeSeconds": 200}])
    f.add(1, "sleep", "2024-03-02", {"sleepTimeSeconds": 100, "sleepLevels": []})
    f.add(1, "sleep", "2024-03-03", {"sleepLevels": {"deep": {"seconds": 60}, "rem": None}, "sleepScores": {"overall": 81}})
    raw = f.df(spark)
    rows = {r.date.isoformat(): r for r in normalize.normalize_sleep(raw).collect()}
    assert set(rows) == {"2024-03-01", "2024-03-03"}
    assert rows["2024-03-01"].total_sleep_seconds == 100
    assert (rows["2024-03-03"].deep_sleep_seconds, rows["2024-03-03"].rem_sleep_seconds, rows["2024-03-03"].sleep_score) == (60, None, 81)
    got = {r.date.isoformat(): r.outcome for r in outcomes.payload_outcomes(raw).collect()}
    assert got["2024-03-02"] == "error"


def test_privacy_protected(spark):
    f = Fetches()
    f.add(1, "daily_stats", "2024-03-01", None, error='403 Forbidden {"message": "privacyProtected"}')
    f.add(1, "daily_stats", "2024-03-02", None, error="502 Bad Gateway")
    got = {r.date.isoformat(): r.outcome for r in outcomes.payload_outcomes(f.df(spark)).collect()}
    assert got == {"2024-03-01": "privacy_protected", "2024-03-02": "error"}


def test_backfill_dates(spark):
    users = wearers(spark, [7])
    got = sorted(r.date.isoformat() for r in backfill_dates(users, dt.date(2024, 3, 1), 2).collect())
    assert got == ["2024-02-28", "2024-02-29"]
    assert backfill_dates(users, dt.date(2024, 3, 1), 0).count() == 0


def test_first_heart_rate_write_wins(spark):
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 52})
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 60})
    (row,) = staging.staged_heart_rate_from(f.df(spark)).collect()
    assert row.resting_heart_rate == 52


def test_null_activity_ids_never_conflict(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", [{"activityId": None, "duration": 1}, {"activityId": None, "duration": 1}])
    f.add(1, "activities", "2024-03-01", [{"activityId": 5, "duration": 1}, {"activityId": 5, "duration": 2}])
    staged = staging.staged_activities_from(f.df(spark)).collect()
    assert sorted((r.activity_id is None, r.duration_seconds) for r in staged) == [(False, 1), (True, 1), (True, 1)]


def test_stress_refetch_adds_row_copy_does_not(spark):
    f = Fetches()
    fid = f.add(1, "stress", "2024-03-01", {"averageStressLevel": 30})
    f.add(1, "stress", "2024-03-01", {"averageStressLevel": 35})
    f.rows.append(f.rows[0])
    assert fid == f.rows[-1][0]
    assert staging.staged_stress_log_from(f.df(spark)).count() == 2


def test_upsert_replaces_seven_keeps_four(spark):
    d = dt.date(2024, 3, 1)
    stored = spark.createDataFrame(
        [(1, d, 9000, 2000, 500, 52, 170, 1, Decimal("5.00"), 30, Decimal("24.80"), 94, dt.datetime(2024, 3, 2)),
         (2, d, None, None, None, 60, None, 0, Decimal("0.00"), 0, Decimal("26.00"), 92, dt.datetime(2024, 3, 2))],
        schemas.DAILY_METRICS)
    update = spark.createDataFrame(
        [(1, d, None, None, None, None, None, 0, Decimal("0.00"), 0, Decimal("25.00"), 94, dt.datetime(2024, 3, 9))],
        schemas.DAILY_METRICS)
    got = {r.user_id: r for r in upsert_daily_metrics(stored, update).collect()}
    assert got[1].total_steps == 9000 and got[1].resting_heart_rate is None and got[1].max_heart_rate == 170
    assert got[1].processed_at == dt.datetime(2024, 3, 9)
    assert got[2].resting_heart_rate == 60 and got[2].processed_at == dt.datetime(2024, 3, 2)


def test_levels(spark):
    df = spark.createDataFrame([(1, 19, Decimal("9.90")), (2, 20, Decimal("0.00"))], "user_id bigint, total_activities bigint, total_km decimal(20,2)")
    with_xp = df.select("user_id", serving.xp_of(df.total_activities, df.total_km).alias("xp"))
    got = {r.user_id: (r.xp, r.level) for r in with_xp.select("user_id", "xp", serving.level_of(with_xp.xp).alias("level")).collect()}
    assert got == {1: (1999, 1), 2: (2000, 2)}


def test_insight_thresholds(spark):
    rows = [(1, 55, Decimal("24.90"), 0, 90), (2, 56, Decimal("25.00"), 0, 89)]
    latest = spark.createDataFrame(rows, "user_id bigint, r int, a decimal(5,2), n int, s int")
    got = {}
    for r in serving.insights_from_latest(latest).collect():
        got.setdefault(r.user_id, set()).add(r.rule_order)
    assert got == {1: {1, 2, 4}, 2: {5}}


def test_bundle_drops_failed_stats_and_nulls_failed_sleep(spark):
    f = Fetches()
    f.add(1, "daily_stats", "2024-03-01", None, error="HTTP 500")
    f.add(1, "sleep", "2024-03-01", {"sleepTimeSeconds": 1})
    f.add(1, "daily_stats", "2024-03-02", {"totalSteps": 5})
    f.add(1, "sleep", "2024-03-02", None, error="HTTP 500")
    f.add(1, "steps", "2024-03-02", [{"steps": 3}, {"steps": 4}])
    f.add(1, "body_composition", "2024-03-02", [])
    rows = bundles.daily_bundle(f.df(spark)).collect()
    assert [(r.date.isoformat(), r.sleep, r.steps, r.body) for r in rows] == [("2024-03-02", None, '{"steps":3}', None)]
