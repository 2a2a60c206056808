"""The whole dashboard of each wearer as one row of JSON documents, ready to serve."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.operators import serving


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _listed(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Per user the rows as a JSON list, sorted by the column ``order`` and without it."""
    shown = [c for c in rows.columns if c not in ("user_id", order)]
    lists = rows.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(order, *shown))).alias("items"))
    return lists.select("user_id", _json(F.transform("items", lambda i: F.struct(*[i[c].alias(c) for c in shown]))).alias(name))


def dashboard_documents(metrics: DataFrame, activities: DataFrame, wearers: DataFrame, as_of) -> DataFrame:
    """``user_id, overview, trends, activities, insights`` of every wearer, those without data included.

    The activity log holds the trailing window of ``detailed_activities``, newest first.
    """
    overview = serving.dashboard_overview(metrics, wearers)
    overview = overview.select("user_id", _json(F.struct(*[c for c in overview.columns if c != "user_id"])).alias("overview"))
    trends = serving.health_trends(metrics, as_of)
    arrays = [c for c in trends.columns if c != "user_id"]
    trends = trends.select("user_id", _json(F.struct(*arrays)).alias("trends"))
    log = _listed(serving.activity_log(activities, as_of), "rank", "activities")
    insights = _listed(serving.health_insights(metrics, wearers), "rule_order", "insights")
    joined = overview.join(trends, "user_id", "left").join(log, "user_id", "left").join(insights, "user_id", "left")
    return joined.select(
        "user_id",
        "overview",
        F.coalesce("trends", F.lit(json.dumps({c: [] for c in arrays}))).alias("trends"),
        F.coalesce("activities", F.lit("[]")).alias("activities"),
        "insights",
    )
