"""Data-quality and operations reports over landed fetches and staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.schemas import STAGED_KINDS
from strideline.sources.landing import distinct_fetches

USABLE = ["ok", "empty"]

#: Accuracy of the percentile sketch (relative rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10000


def outcome_counts_by_day(outcomes: DataFrame) -> DataFrame:
    """Fetches and distinct users per requested day, kind and outcome; ``outcomes`` has a row per fetch."""
    return outcomes.groupBy("date", "kind", "outcome").agg(
        F.count("*").alias("fetches"), F.count_distinct("user_id").alias("users")
    )


def late_fetch_report(raw: DataFrame) -> DataFrame:
    """How many days after the requested day fetches arrive, per kind, and how many of them failed."""
    fetches = distinct_fetches(raw.select("fetch_id", "kind", "date", "fetched_at", "error"))
    lag = F.datediff(F.to_date("fetched_at"), F.col("date")).cast("int")
    return fetches.groupBy("kind", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count("error").alias("failed")
    )


def failed_fetches_to_retry(outcomes: DataFrame) -> DataFrame:
    """User, kind and day groups whose latest fetch failed with a retryable error; ``outcomes`` carry their ``error`` text.

    Privacy-protected fetches are not retryable. ``last_error`` is NULL when the
    failure was an invalid or rejected payload rather than a fetch error.
    """
    latest = F.max_by(F.struct("outcome", "fetched_at", "error"), F.struct("fetched_at", "fetch_id"))
    groups = outcomes.groupBy("user_id", "kind", "date").agg(latest.alias("last"), F.count(F.lit(1)).alias("attempts"))
    return groups.where(F.col("last.outcome") == "error").select(
        "user_id",
        "kind",
        "date",
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.error").alias("last_error"),
    )


def backfill_gaps(outcomes: DataFrame) -> DataFrame:
    """Days inside each user's synced span without any usable fetch of the staged kinds.

    The span runs from the user's least to greatest requested date; the days
    are generated per user from that range, which is bounded by the calendar,
    not by the number of fetches.
    """
    staged = outcomes.where(F.col("kind").isin(STAGED_KINDS))
    spans = staged.groupBy("user_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select("user_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    usable = staged.where(F.col("outcome").isin(USABLE)).select("user_id", "date").distinct()
    return days.join(usable, ["user_id", "date"], "left_anti")


def unscored_activity_days(activities: DataFrame, heart_rate: DataFrame) -> DataFrame:
    """Days with staged activities but no staged heart rate, so they earn no metrics row."""
    per_day = (
        activities.where(F.col("start_time").isNotNull())
        .groupBy("user_id", F.to_date("start_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    return per_day.join(heart_rate.select("user_id", "date"), ["user_id", "date"], "left_anti")


#: Columns that make up an activity's content when comparing deliveries.
CONTENT_COLUMNS = [
    "activity_type",
    "activity_name",
    "start_time",
    "duration_seconds",
    "distance_meters",
    "calories",
    "avg_heart_rate",
    "max_heart_rate",
    "avg_speed",
    "elevation_gain",
]


def activity_conflicts(activities: DataFrame) -> DataFrame:
    """Activity ids delivered with more than one distinct content, with version and delivery counts.

    Distinct versions are counted by grouping on the content itself, where
    NULLs compare equal.
    """
    keyed = activities.where(F.col("activity_id").isNotNull())
    versions = keyed.groupBy("user_id", "activity_id", *CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("user_id", "activity_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("deliveries")
    )
    return per_id.where(F.col("versions") >= 2).select(
        "user_id", "activity_id", F.col("versions").cast("bigint"), F.col("deliveries").cast("bigint")
    )


def activity_type_totals(activities: DataFrame) -> DataFrame:
    """Per user and staged activity type: lifetime count, kilometres and minutes, unrounded.

    Sums are exact (decimal metres, integral seconds) before the division.
    """
    return activities.groupBy("user_id", "activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce((F.sum("distance_meters") / F.lit(1000)).cast("double"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("duration_seconds").cast("double") / F.lit(60.0), F.lit(0.0)).alias("total_minutes"),
    )


def approx_daily_active_users(outcomes: DataFrame) -> DataFrame:
    """Distinct users with a usable fetch per requested day.

    Fetches are first reduced to one row per user and day, which also happens
    before the shuffle, so the exact count costs no more than a sketch of them.
    """
    usable = outcomes.where(F.col("outcome").isin(USABLE)).select("date", "user_id").distinct()
    return usable.groupBy("date").agg(F.count("user_id").alias("users"))


def approx_score_percentiles(metrics: DataFrame) -> DataFrame:
    """Per stored day: how many scores, and approximate median and 90th percentile of them."""
    scored = metrics.where(F.col("longevity_score").isNotNull())
    agg = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("longevity_score", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "date",
        F.col("scored").cast("bigint"),
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
    )
