"""Fetches that only repeat the one before, as frequent syncs land them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.functions.json import as_array, parse_json

#: Kinds of which only the first of equal payloads counts. In the logs (stress, body composition) every fetch does.
REPEATABLE = ["activities", "heart_rate", "sleep", "daily_stats", "steps"]


def _unnamed_activity() -> F.Column:
    """True for an activities payload with an element without an id: staging keeps each of those, repeated or not."""
    activity_id = lambda el: F.try_variant_get(el, "$.activityId", "variant")
    unnamed = F.exists(as_array(parse_json(F.col("payload"))), lambda el: activity_id(el).isNull() | F.is_variant_null(activity_id(el)))
    return F.when(F.col("kind") == "activities", F.coalesce(unnamed, F.lit(False))).otherwise(F.lit(False))


def redundant_fetches(raw: DataFrame) -> DataFrame:
    """Fetches whose payload equals that of the user's fetch just before, for the same kind and day.

    ``kept_fetch_id`` is the first fetch of the unbroken run of equal payloads. A
    failed fetch ends a run. Payloads are compared by digest, so the sort by
    time moves a few bytes for each fetch, however long its payload.
    """
    fetches = raw.where(F.col("kind").isin(REPEATABLE))
    digest = F.when(F.col("error").isNull() & ~_unnamed_activity(), F.sha2("payload", 256)).alias("digest")
    fetches = fetches.select("fetch_id", "user_id", "kind", "date", "fetched_at", digest).dropDuplicates(["fetch_id"])
    in_time = Window.partitionBy("user_id", "kind", "date").orderBy("fetched_at", "fetch_id")
    repeats = F.coalesce(F.col("digest") == F.lag("digest").over(in_time), F.lit(False))
    fetches = fetches.withColumn("repeats", repeats)
    kept = F.last(F.when(~F.col("repeats"), F.col("fetch_id")), ignorenulls=True).over(in_time)
    return fetches.withColumn("kept_fetch_id", kept).where("repeats").select("fetch_id", "user_id", "kind", "date", "kept_fetch_id")


def without_fetches(raw: DataFrame, redundant: DataFrame) -> DataFrame:
    """Every other fetch of ``raw`` once; both steps work by fetch id, so payloads are shuffled at most once."""
    return raw.join(redundant.select("fetch_id"), "fetch_id", "left_anti").dropDuplicates(["fetch_id"]).select(*raw.columns)
