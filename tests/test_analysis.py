"""Overlaps, personal ages, the wide daily table, rescoring and dashboard documents on hand-made rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from strideline import schemas
from strideline.operators import analysis, planning, staging, upkeep
from strideline.operators.dashboard import dashboard_documents
from strideline.plans.runs import rescore_warehouse
from strideline.plans.warehouse import Warehouse
from strideline.session import run_dir
from tests.rows import T0, Fetches, activity, wearers

DAY = dt.date(2024, 3, 1)


def stored(spark, *rows):
    """Stored days from (user, date, rate, activities, age, score)."""
    full = [(u, d, None, None, None, r, None, n, Decimal(0), 0, a and Decimal(a), s, T0) for u, d, r, n, a, s in rows]
    return spark.createDataFrame(full, schemas.DAILY_METRICS)


def test_overlaps_count_shared_time_once(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", [
        activity(1, "2024-03-01 07:00:00", 3600, 1), activity(2, "2024-03-01 07:30:00", 2400, 1),
        activity(3, "2024-03-01 08:10:00", 60, 1),  # starts as the second ends
        activity(4, "2024-03-02 23:50:00", 1200, 1), activity(5, "2024-03-03 00:05:00", 60, 1),
        activity(7, "2024-03-05 09:00:00", 60, 1), activity(6, "2024-03-05 09:00:00", 60, 1),
    ])
    f.add(2, "activities", "2024-03-01", [activity(9, "2024-03-01 07:00:00", 3600, 1)])
    found = analysis.overlapping_activities(staging.staged_activities_from(f.df(spark))).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 1800, 0.75), (1, 4, 5, 60, 1.0), (1, 6, 7, 60, 1.0)]


def test_personal_age_in_completed_years(spark):
    born = lambda value: json.dumps({"userData": {"birthDate": value}})
    account = spark.createDataFrame([
        (1, 1, "user_settings", T0, born("1984-06-15"), None), (2, 1, "user_settings", T0 + dt.timedelta(1), born("15.06.1990"), None),
        (3, 2, "user_settings", T0, born("2000-02-29"), None), (4, 3, "user_settings", T0, born(19840615), None),
    ], schemas.ACCOUNT_FETCHES)
    metrics = stored(spark, (1, dt.date(2024, 6, 14), 60, 2, None, None), (2, dt.date(2023, 2, 28), None, 0, None, None),
                     (2, dt.date(2023, 3, 1), 0, 0, None, None), (3, DAY, 50, 0, None, None))
    rows = {(r.user_id, r.date): r for r in analysis.personal_aging(metrics, account).collect()}
    first = rows[1, dt.date(2024, 6, 14)]
    assert (first.chronological_age, first.biological_age, first.years_gained) == (39, Decimal("39.6"), Decimal("-0.6"))
    assert first.aging_velocity == pytest.approx(0.6 / 39)
    assert [rows[2, dt.date(2023, 2, 28)].chronological_age, rows[2, dt.date(2023, 3, 1)].chronological_age, rows[3, DAY].chronological_age] == [22, 23, 25]


def test_rescoring_twice_changes_nothing_more(spark):
    warehouse = Warehouse(spark, run_dir(spark, "rescoring_test"))
    warehouse.init_metrics(stored(spark, (1, DAY, 52, 2, "0.00", 94), (2, DAY, 52, 2, "24.80", 94), (3, DAY, 50_000, 0, None, None)))
    found = rescore_warehouse(warehouse, run_dir(spark, "outdated_test"), dt.datetime(2025, 1, 1)).collect()
    assert sorted(map(tuple, found)) == [(1, DAY, Decimal("0.00"), Decimal("24.80"), 94, 94), (3, DAY, None, None, None, 70)]
    assert {r.user_id: r.processed_at for r in warehouse.read("daily_metrics").collect()} == {1: dt.datetime(2025, 1, 1), 2: T0, 3: dt.datetime(2025, 1, 1)}
    assert upkeep.outdated_days(warehouse.read("daily_metrics")).count() == 0


def test_filling_keeps_what_the_staged_tables_lack(spark):
    f = Fetches()
    f.add(1, "daily_stats", "2024-03-01", {"totalSteps": 0, "totalKilocalories": None})
    f.add(2, "daily_stats", "2024-03-01", {"totalSteps": 5})
    metrics = stored(spark, (1, DAY, 52, 0, None, None)).selectExpr("* except (total_steps, total_calories)", "7 total_steps", "8 total_calories")
    raw = f.df(spark)
    filled = upkeep.fill_days(metrics, staging.staged_daily_stats_from(raw), staging.staged_heart_rate_from(raw), T0).collect()
    assert [(r.user_id, r.total_steps, r.total_calories) for r in filled] == [(1, 0, 8)]


def test_plan_follows_each_frequency(spark):
    now = dt.datetime(2024, 3, 10, 6, 30)
    f = Fetches()
    for user, fetched in [(1, dt.datetime(2024, 3, 10, 5, 59)), (2, dt.datetime(2024, 3, 10, 0, 0)), (3, dt.datetime(2024, 3, 3, 23, 59)), (5, dt.datetime(2024, 3, 9))]:
        f.add(user, "sleep", "2024-03-05", {}, fetched_at=fetched)
    settings = [(1, True, " Hourly\n"), (2, None, None), (3, True, "weekly"), (4, True, "often"), (5, False, "daily"), (9, True, "daily")]
    plan = planning.sync_plan(spark.createDataFrame(settings, "user_id long, sync_enabled boolean, sync_frequency string"), wearers(spark, [1, 2, 3, 4, 5]), f.df(spark), now)
    got = {r.user_id: (r.frequency, r.from_date.day, r.to_date.day) for r in plan.collect()}
    assert got == {1: ("hourly", 6, 9), 3: ("weekly", 6, 9), 4: ("daily", 3, 9)}


def test_dashboard_documents_cover_wearers_without_data(spark):
    f = Fetches()
    f.add(1, "activities", "2024-03-01", [activity(1, "2024-03-01 07:00:00", 60, None), activity(2, "2024-03-02 07:00:00", 120, 1000)])
    rows = dashboard_documents(stored(spark, (1, DAY, 52, 2, "24.80", 94)), staging.staged_activities_from(f.df(spark)), wearers(spark, [1, 2]), dt.date(2024, 3, 3))
    documents = {r.user_id: {c: json.loads(r[c]) for c in ("overview", "trends", "activities", "insights")} for r in rows.collect()}
    assert [a["duration_minutes"] for a in documents[1]["activities"]] == [2.0, 1.0]
    assert documents[1]["trends"]["dates"] == ["2024-03-01"] and documents[1]["trends"]["total_steps"] == [None]
    assert [i["type"] for i in documents[1]["insights"]] == ["achievement", "success", "success", "achievement"]
    assert documents[2]["activities"] == [] and set(map(len, documents[2]["trends"].values())) == {0} and len(documents[2]["trends"]) == 7
    assert documents[2]["overview"]["longevity_score"] == 80 and len(documents[2]["insights"]) == 1
