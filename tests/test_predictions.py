"""Forecasts recover a known trend on held-out days, and stay in range."""

import datetime as dt
import random
from decimal import Decimal

from strideline import schemas
from strideline.operators import predictions


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for user, (age0, slope) in {1: (30.0, -0.05), 2: (24.0, 0.02), 3: (26.0, 0.0)}.items():
        for d in range(60):
            age = age0 + slope * d + rng.uniform(-0.3, 0.3)
            rows.append((user, start + dt.timedelta(days=d), None, None, None, 55 + d % 3, None, 1, None, 0,
                         round(age, 2), int(max(70, min(100, 100 - 2 * abs(age - 22)))), dt.datetime(2024, 3, 1)))
    df = spark.createDataFrame([r[:10] + (Decimal(str(r[10])),) + r[11:] for r in rows], schemas.DAILY_METRICS)
    cutoff = start + dt.timedelta(days=50)
    got = predictions.health_predictions(df, cutoff, horizon=10).collect()
    assert len(got) == 30
    truth = {(r[0], r[1]): float(r[10]) for r in rows}
    errors = [abs(p.biological_age - truth[(p.user_id, p.date)]) for p in got]
    naive = {}
    for r in rows:
        if r[1] < cutoff:
            naive.setdefault(r[0], []).append(float(r[10]))
    naive_errors = [abs(sum(naive[p.user_id]) / len(naive[p.user_id]) - truth[(p.user_id, p.date)]) for p in got]
    assert sum(errors) / len(errors) < 0.35
    assert sum(errors) < sum(naive_errors)
    assert all(70 <= p.longevity_score <= 100 for p in got)
    assert all(p.trained_days == 50 for p in got)


def test_single_day_users_get_their_mean(spark):
    row = (5, dt.date(2024, 1, 1), None, None, None, 0, None, 0, None, 0, None, 81, dt.datetime(2024, 1, 2))
    df = spark.createDataFrame([row], schemas.DAILY_METRICS)
    (p,) = predictions.health_predictions(df, dt.date(2024, 1, 5), horizon=1).collect()
    assert p.longevity_score == 81.0 and p.biological_age is None and p.resting_heart_rate is None
