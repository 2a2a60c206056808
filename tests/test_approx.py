"""Approximate fleet counts stay within their stated error of the exact answers."""

import math

from strideline.plans import reports
from tests.compare import duck_rows

EXACT_USERS = """
WITH o AS ({outcomes})
SELECT date, count(DISTINCT user_id) FROM o WHERE outcome IN ('ok', 'empty') GROUP BY 1
"""


def test_daily_active_users(spark, data_dir):
    from strideline.operators.sql import reference_sql

    root = f"{data_dir}/sf0.01"
    _, exact_rows = duck_rows(root, EXACT_USERS.format(outcomes=reference_sql("payload_outcomes")))
    exact = dict(exact_rows)
    got = {r.date: r.users for r in reports.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    within_2 = 0
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        assert abs(got[day] - n) <= 0.05 * n
        within_2 += abs(got[day] - n) <= 0.02 * n
    assert within_2 >= 0.95 * len(exact)


def test_score_percentiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, rows = duck_rows(root, "SELECT date, list(longevity_score ORDER BY longevity_score) FROM daily_metrics_store "
                              "WHERE longevity_score IS NOT NULL GROUP BY 1")
    scores = dict(rows)
    got = {r.date: r for r in reports.approx_score_percentiles(spark, root).collect()}
    assert set(got) == set(scores)
    for day, values in scores.items():
        n = len(values)
        assert got[day].scored == n
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90)):
            rank = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = set(values[max(0, rank - 1 - slack): rank + slack])
            assert value in allowed
