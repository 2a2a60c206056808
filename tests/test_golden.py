"""The golden four-user scenario, end to end from landed payloads."""

import datetime as dt
from decimal import Decimal

import pytest

from strideline.operators import metrics, serving, staging
from tests.rows import GOLDEN_METRICS, golden_fetches, wearers

NOW = dt.datetime(2024, 3, 10, 12, 0, 0)


@pytest.fixture(scope="module")
def staged(spark):
    raw = golden_fetches().df(spark)
    return staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw)


@pytest.fixture(scope="module")
def daily(spark, staged):
    hr, acts = staged
    return metrics.daily_metrics(hr, acts, NOW)


def test_daily_metrics(daily):
    got = sorted(
        (r.user_id, r.date.isoformat(), r.resting_heart_rate, r.activities_count, r.total_distance_km,
         r.total_activity_duration_minutes, r.biological_age, r.longevity_score)
        for r in daily.collect()
    )
    assert got == sorted(GOLDEN_METRICS)
    assert all(r.processed_at == NOW and r.total_steps is None for r in daily.collect())


def test_overview(spark, daily):
    users = wearers(spark, [1, 2, 3, 4])
    got = {r.user_id: r for r in serving.dashboard_overview(daily, users).collect()}
    one = got[1]
    assert (one.current_bio_age, one.aging_velocity, one.longevity_score) == (24.6, -0.016, 94)
    assert (one.years_gained, one.streak_days, one.xp, one.level) == (0.4, 3, 2200, 2)
    two = got[2]
    assert (two.current_bio_age, two.aging_velocity, two.longevity_score, two.years_gained) == (28.0, 0.12, 88, -3.0)
    three = got[3]
    assert (three.current_bio_age, three.aging_velocity, three.longevity_score, three.streak_days) == (25.0, 0.0, 94, 0)
    four = got[4]
    assert (four.current_bio_age, four.aging_velocity, four.longevity_score, four.years_gained, four.streak_days, four.level, four.xp) == (
        25.0, 0.0, 80, 0.0, 0, 1, 0)


def test_insights(spark, daily):
    users = wearers(spark, [1, 2, 3, 4])
    rules = {}
    for r in serving.health_insights(daily, users).collect():
        rules.setdefault(r.user_id, []).append(r.rule_order)
    assert {u: sorted(v) for u, v in rules.items()} == {1: [1, 2, 3, 4], 2: [5], 3: [4], 4: [5]}
    messages = {(r.user_id, r.rule_order): (r.message, r.impact) for r in serving.health_insights(daily, users).collect()}
    assert "48" in messages[(1, 1)][0]
    assert "24.6" in messages[(1, 2)][0] and messages[(1, 2)][1] == "+0.4 years gained"
    assert "1" in messages[(1, 3)][0] and "94" in messages[(1, 4)][0]


def test_sync_status(spark, daily):
    users = wearers(spark, [1, 2, 3, 4])
    got = {r.user_id: (r.total_days, r.status) for r in serving.sync_status(daily, users).collect()}
    assert got == {1: (4, "active"), 2: (1, "active"), 3: (2, "active"), 4: (0, "pending")}


def test_recent_activities(staged):
    _, acts = staged
    got = [(r.rank, r.start_time, r.duration_minutes, r.distance_km) for r in serving.recent_activities(acts, 3).where("user_id = 1").orderBy("rank").collect()]
    assert [g[1] for g in got] == ["", "2024-03-05T06:30:00", "2024-03-04T08:00:00"]
    assert got[0][2] == 1.0 and got[1][3] == 165.0


def test_status_labels(spark, daily):
    labels = {r.user_id: r for r in serving.status_labels(serving.dashboard_overview(daily, wearers(spark, [1, 2, 3, 4]))).collect()}
    assert (labels[1].score_tier, labels[1].direction) == ("ELITE STATUS", "AGING SLOWER")
    assert (labels[2].score_tier, labels[2].direction) == ("OPTIMIZING", "AGING FASTER")
    assert labels[3].direction == "AGING FASTER"
    assert round(labels[1].velocity_percent, 6) == -1.6


def test_scores_stay_in_range(spark):
    pairs = [(rate, n) for rate in range(30, 221, 7) for n in range(0, 21, 3)]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), rate, n) for i, (rate, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "user_id bigint, date date, resting_heart_rate int, activities_count int")
    aged = metrics.biological_age(df)
    scores = [r.longevity_score for r in metrics.longevity_score(aged).collect()]
    assert min(scores) >= 70 and max(scores) <= 100
    exact = {(r[2], r[3]): Decimal(25) + Decimal(r[2] - 50) / 10 - Decimal(r[3]) / 5 for r in rows}
    got = {(r.resting_heart_rate, r.activities_count): r.biological_age for r in df.join(aged, ["user_id", "date"]).collect()}
    assert all(got[k] == v.quantize(Decimal("0.01")) for k, v in exact.items())
