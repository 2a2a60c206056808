"""Serving tables after a stopped refresh, and scores of extreme rates. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from strideline.operators import metrics, serving, staging
from strideline.plans import replay
from strideline.plans.serving_tables import INSIGHTS, OVERVIEW, RECENT, ServingTables
from strideline.plans.warehouse import Warehouse
from tests.rows import T0, Fetches, golden_fetches, wearers


def test_a_stopped_refresh_loses_no_user(spark, monkeypatch):
    raw = golden_fetches().df(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-serving-"))
    staged = staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw)
    wh.upsert_metrics(metrics.daily_metrics(*staged, T0))
    wh.append_new("staged_activities", staging.staged_activities_from(raw, traced=True))
    users = wearers(spark, range(1, 40))
    st = ServingTables(spark, tempfile.mkdtemp(prefix="run-serving-"))
    rows = st._rows
    with monkeypatch.context() as patched:  # stopped after the first table
        patched.setattr(st, "_rows", lambda *args: {OVERVIEW: rows(*args)[OVERVIEW]})
        st.init_if_missing(users, wh)
    st.init_if_missing(users, wh)

    def stop(scratch):
        raise RuntimeError("stopped before the swap")

    with monkeypatch.context() as patched:
        patched.setattr(st, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            st.refresh(users.where("user_id = 1"), users, wh)
    st.refresh(users.where("user_id = 2"), users, wh)
    full = {
        OVERVIEW: serving.dashboard_overview(wh.read("daily_metrics"), users),
        RECENT: serving.recent_activities(wh.read("staged_activities")),
        INSIGHTS: serving.health_insights(wh.read("daily_metrics"), users),
    }
    for name, expected in full.items():
        assert sorted(map(str, st.read(name).select(expected.columns).collect())) == sorted(map(str, expected.collect())), name


def test_an_extreme_rate_has_a_score(spark):
    f = Fetches()
    f.add(1, "heart_rate", "2024-03-01", {"restingHeartRate": 50_000})
    replayed = replay.daily_sync_replay(f.df(spark)).collect()
    assert [(r.biological_age, r.longevity_score) for r in replayed] == [(None, 70)]
    day = spark.createDataFrame([(1, dt.date(2024, 3, 1), 50_000, 0)], "user_id long, date date, resting_heart_rate int, activities_count int")
    assert metrics.longevity_score(metrics.exact_age(day)).first().longevity_score == 70
