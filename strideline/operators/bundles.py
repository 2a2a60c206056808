"""Bundles of raw payloads: per day, per account, recent activities, and export snapshots.

Bundles gather the latest fetch of each kind (greatest ``fetched_at``, then
greatest ``fetch_id``) with one grouped ``max_by`` per kind, the pivot done in
a single aggregation instead of one join per kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.functions.fence import fence
from strideline.functions.json import as_array, is_valid_json, parse_json
from strideline.functions.time import ntz
from strideline.schemas import ACCOUNT_KINDS

#: Payload kinds of a daily bundle and the column each fills.
BUNDLE_KINDS = [("daily_stats", "stats"), ("steps", "steps"), ("heart_rate", "heart_rate"), ("sleep", "sleep"), ("body_composition", "body")]
SUMMARY_LIMIT = 10
SNAPSHOT_ACTIVITIES = 5


def _latest_per_kind(rows: DataFrame, keys: list[str], kinds: list[str]) -> DataFrame:
    """One row per ``keys`` with, for each kind, the latest fetch's ``(payload, error)`` in column ``kind``."""
    order = F.struct("fetched_at", "fetch_id")
    aggs = []
    for kind in kinds:
        mine = F.col("kind") == kind
        aggs.append(F.max_by(F.when(mine, F.struct("payload", "error")), F.when(mine, order)).alias(kind))
    return rows.where(F.col("kind").isin(kinds)).groupBy(*keys).agg(*aggs)


def _succeeded(latest: Column) -> Column:
    return latest.isNotNull() & latest["error"].isNull() & is_valid_json(latest["payload"])


def _first_if_list(latest: Column) -> Column:
    """The latest payload as JSON, or its first element when it is a non-empty list; NULL if failed or JSON null."""
    v = F.when(_succeeded(latest), F.try_parse_json(latest["payload"]))
    first = F.try_variant_get(v, "$[0]", "variant")
    unwrapped = F.when(F.size(as_array(v)) > 0, first).otherwise(v)
    return F.when(~F.is_variant_null(unwrapped), F.to_json(unwrapped))


def daily_bundle(raw: DataFrame) -> DataFrame:
    """Five payload kinds of each user-day in one row; a day whose latest stats fetch failed is dropped."""
    latest = _latest_per_kind(raw, ["user_id", "date"], [k for k, _ in BUNDLE_KINDS])
    latest = latest.where(_succeeded(F.col("daily_stats")))
    body = F.when(_succeeded(F.col("body_composition")), F.try_parse_json(F.col("body_composition.payload")))
    body_json = F.when(F.try_variant_get(body, "$", "struct<>").isNotNull(), F.to_json(body))
    out = latest.select(
        "user_id",
        "date",
        F.to_json(F.try_parse_json(F.col("daily_stats.payload"))).alias("stats"),
        _first_if_list(F.col("steps")).alias("steps"),
        _first_if_list(F.col("heart_rate")).alias("heart_rate"),
        _first_if_list(F.col("sleep")).alias("sleep"),
        body_json.alias("body"),
    )
    return fence(out, ["stats", "steps", "heart_rate", "sleep", "body"])


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def range_bundles(bundles: DataFrame, start, end) -> DataFrame:
    """The daily bundles of ``[start, end]``; ``start > end`` gives none."""
    start, end = _as_date(start), _as_date(end)
    return bundles.where(F.col("date").between(F.lit(start), F.lit(end)))


def profile_bundle(account: DataFrame) -> DataFrame:
    """Each user's latest profile, settings and devices payloads; no row unless all three succeeded."""
    latest = _latest_per_kind(account, ["user_id"], ACCOUNT_KINDS)
    ok = _succeeded(F.col("profile")) & _succeeded(F.col("user_settings")) & _succeeded(F.col("devices"))
    return latest.where(ok).select(
        "user_id",
        F.col("profile.payload").alias("profile"),
        F.col("user_settings.payload").alias("user_settings"),
        F.col("devices.payload").alias("devices"),
    )


#: Fields of an activity summary: JSON key, column, and type.
SUMMARY_FIELDS = [
    ("activityId", "id", "bigint"),
    ("activityName", "name", "string"),
    ("startTimeLocal", "start_time", "string"),
    ("duration", "duration", "double"),
    ("distance", "distance", "double"),
    ("calories", "calories", "double"),
    ("averageHR", "avg_heart_rate", "double"),
    ("maxHR", "max_heart_rate", "double"),
    ("elevationGain", "elevation_gain", "double"),
    ("averageSpeed", "avg_speed", "double"),
    ("maxSpeed", "max_speed", "double"),
]

SUMMARY_COLUMNS = [
    "user_id",
    "position",
    "id",
    "name",
    "type",
    "start_time",
    "duration",
    "distance",
    "calories",
    "avg_heart_rate",
    "max_heart_rate",
    "elevation_gain",
    "avg_speed",
    "max_speed",
]

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _summary_value(el: Column, key: str, dtype: str) -> Column:
    v = F.try_variant_get(el, f"$.{key}", "variant")
    sch = F.schema_of_variant(v)
    if dtype == "string":
        return F.when(v.isNotNull() & ~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))
    is_number = sch.isin(*_NUMBER_TYPES) | sch.startswith("DECIMAL")
    if dtype == "bigint":
        return F.when(is_number, F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def activity_summaries(raw: DataFrame, limit: int = SUMMARY_LIMIT) -> DataFrame:
    """From each user's latest valid recent-activity list, the first ``limit`` object entries as twelve fields.

    No defaults and no rejection: missing, null or non-numeric values are NULL,
    and the start time stays text.
    """
    lists = raw.where((F.col("kind") == "activity_list") & F.col("error").isNull()).select(
        "user_id", "fetch_id", "fetched_at", parse_json(F.col("payload")).alias("v")
    )
    lists = fence(lists, ["v"]).where(as_array(F.col("v")).isNotNull())
    latest = lists.groupBy("user_id").agg(F.max_by(F.col("v"), F.struct("fetched_at", "fetch_id")).alias("v"))
    items = latest.select("user_id", F.posexplode(as_array(F.col("v"))).alias("position", "el")).where(
        F.col("position") < limit
    )
    items = items.where(F.try_variant_get("el", "$", "struct<>").isNotNull())
    el = F.col("el")
    atype = F.try_variant_get(el, "$.activityType", "variant")
    type_key = F.try_variant_get(atype, "$.typeKey", "variant")
    type_col = F.when(
        F.try_variant_get(atype, "$", "struct<>").isNotNull() & type_key.isNotNull() & ~F.is_variant_null(type_key),
        F.try_variant_get(type_key, "$", "string"),
    )
    cols = {col: _summary_value(el, key, dtype).alias(col) for key, col, dtype in SUMMARY_FIELDS}
    cols["type"] = type_col.alias("type")
    out = items.select("user_id", F.col("position").cast("int").alias("position"), *[cols[c] for c in SUMMARY_COLUMNS[2:]])
    return out


def export_snapshot(raw: DataFrame, target_date, now) -> DataFrame:
    """Per user with any fetch: the target day's bundle and the five most recent listed activities, as JSON."""
    target = _as_date(target_date)
    users = raw.select("user_id").distinct()
    day = range_bundles(daily_bundle(raw), target, target)
    as_json = {"ignoreNullFields": "false"}
    bundle = day.select(
        "user_id",
        F.to_json(
            F.struct(*[F.try_parse_json(F.col(c)).alias(c) for c in ["stats", "steps", "heart_rate", "sleep", "body"]]),
            as_json,
        ).alias("bundle"),
    )
    recent = (
        activity_summaries(raw)
        .groupBy("user_id")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct(*SUMMARY_COLUMNS[1:]))), 1, SNAPSHOT_ACTIVITIES).alias("items"))
    )
    recent = recent.select(
        "user_id",
        F.to_json(
            F.transform("items", lambda i: F.struct(F.col("user_id").alias("user_id"), *[i[c].alias(c) for c in SUMMARY_COLUMNS[1:]])),
            as_json,
        ).alias("recent"),
    )
    joined = users.join(bundle, "user_id", "left").join(recent, "user_id", "left")
    return joined.select(
        "user_id",
        ntz(now).alias("extraction_time"),
        F.lit(target).alias("target_date"),
        "bundle",
        "recent",
    )
