"""Dashboard reads on a warehouse equal those computed from the landed payloads, and read only what they need."""

import datetime as dt
import re
import tempfile

import pytest

from strideline.operators import metrics, serving, staging
from strideline.plans.live import LiveDashboard
from strideline.plans.warehouse import Warehouse
from tests.rows import T0, golden_fetches, wearers

AS_OF = dt.date(2024, 3, 6)


@pytest.fixture(scope="module")
def synced(spark):
    raw = golden_fetches().df(spark)
    activities = staging.staged_activities_from(raw)
    scored = metrics.daily_metrics(staging.staged_heart_rate_from(raw), activities, T0)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-live-"))
    wh.append_new("staged_activities", staging.staged_activities_from(raw, traced=True))
    wh.upsert_metrics(scored)
    return wh, scored, activities


@pytest.mark.parametrize("asked", [None, [1, 4], []])
def test_live_reads_equal_those_from_payloads(spark, synced, asked):
    wh, scored, activities = synced
    everyone = wearers(spark, [1, 2, 3, 4])
    live = LiveDashboard(wh, everyone, asked)
    expected = {
        live.overview: serving.dashboard_overview(scored, everyone),
        live.insights: serving.health_insights(scored, everyone),
        live.sync_status: serving.sync_status(scored, everyone),
        lambda: live.trends(AS_OF): serving.health_trends(scored, AS_OF),
        live.recent_activities: serving.recent_activities(activities),
        lambda: live.detailed_activities(AS_OF): serving.detailed_activities(activities, AS_OF),
    }
    for read, full in expected.items():
        of_asked = [r for r in full.collect() if asked is None or r.user_id in asked]
        assert sorted(map(str, read().collect())) == sorted(map(str, of_asked))


def test_one_users_activities_come_from_one_bucket(spark, synced):
    plan = LiveDashboard(synced[0], wearers(spark, [1]), [1]).recent_activities()._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", plan) and "PushedFilters: [" in plan and "user_id,1" in plan
