"""Levels of the resting rate, retention and standing among peers, against plain versions on made-up rows."""

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from strideline import schemas
from strideline.operators import cohorts

DAY = dt.date(2024, 1, 1)


def cheapest(values, penalty):
    """All cuts compared exactly, with later starts first among equals."""
    best = {0: (Fraction(0), ())}
    for end in range(1, len(values) + 1):
        options = []
        for start in range(end):
            part = [Fraction(v) for v in values[start:end]]
            mean = sum(part) / len(part)
            options.append((best[start][0] + sum((v - mean) ** 2 for v in part) + penalty, (-start, *best[start][1])))
        best[end] = min(options)
    return [-s for s in reversed(best[len(values)][1])]


def test_retention_counts_each_wearer_once_a_month(spark):
    joined = lambda u, month: (u, None, dt.datetime(2024, month, 5), None, None)
    wearers = spark.createDataFrame([joined(1, 1), joined(2, 1), joined(3, 3), joined(4, 7)], schemas.WEARERS)
    fetch = lambda u, month, outcome="ok": (u, dt.date(2024, month, 9), outcome)
    rows = [fetch(1, 1), fetch(1, 1), fetch(2, 1, "empty"), fetch(1, 3), fetch(2, 2, "error"), fetch(3, 2), fetch(3, 4), fetch(99, 4)]
    found = cohorts.wearer_retention(wearers, spark.createDataFrame(rows, "user_id long, date date, outcome string")).collect()
    first, third = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, found)) == [(first, 0, 2, 2), (first, 1, 2, 0), (first, 2, 2, 1), (first, 3, 2, 0), (third, 0, 1, 0), (third, 1, 1, 1)]


def test_equal_scores_share_a_rank(spark):
    latest = spark.createDataFrame([(1, DAY, 94), (2, DAY, 92), (3, DAY, 92), (4, DAY, 80), (5, DAY, None), (6, DAY, 99), (7, DAY, 99)], "user_id long, date date, longevity_score int")
    aging = spark.createDataFrame([(u, DAY, 39 if u < 6 else 41) for u in range(1, 8)], "user_id long, date date, chronological_age int")
    wearers = spark.createDataFrame([(u,) for u in range(1, 7)], "user_id long")
    found = {r.user_id: (r.age_group, r.peers, r["rank"], r.top_percent) for r in cohorts.peer_standing(latest, aging, wearers).collect()}
    assert found == {1: (30, 4, 1, 25.0), 2: (30, 4, 2, 50.0), 3: (30, 4, 2, 50.0), 4: (30, 4, 4, 100.0), 6: (40, 1, 1, 100.0)}
