"""What a sync extracted per user-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.operators import normalize as N
from strideline.operators.outcomes import payload_outcomes
from strideline.schemas import STAGED_KINDS


def summary_from(outcomes: DataFrame, activities: DataFrame) -> DataFrame:
    """The sync summary from fetch outcomes and accepted activity elements (copies of a fetch may repeat)."""
    outcomes = outcomes.where(F.col("kind").isin(STAGED_KINDS))
    accepted = activities.groupBy("fetch_id").agg(F.count_distinct("position").alias("accepted"))
    rows = outcomes.join(accepted, "fetch_id", "left")
    order = F.struct("fetched_at", "fetch_id")
    aggs = []
    for kind in STAGED_KINDS:
        mine = F.col("kind") == kind
        aggs.append(F.max_by(F.when(mine, F.struct("outcome", "accepted")), F.when(mine, order)).alias(kind))
    latest = rows.groupBy("user_id", "date").agg(*aggs)
    partial = F.array_contains(F.array(*[F.coalesce(F.col(f"{k}.outcome") == "error", F.lit(False)) for k in STAGED_KINDS]), True)
    return latest.select(
        "user_id",
        "date",
        F.coalesce(F.col("activities.accepted"), F.lit(0)).cast("int").alias("activities"),
        F.when(partial, F.lit("partial")).otherwise(F.lit("success")).alias("status"),
    )


def sync_summary(raw: DataFrame) -> DataFrame:
    """Per synced user-day: accepted activities in the latest activities fetch, and ``success`` or ``partial``.

    The latest fetch of each of the six staged kinds decides; ``partial`` means
    one of them has outcome ``error``. Missing kinds, empty and
    privacy-protected fetches do not make a day partial.
    """
    staged = raw.where(F.col("kind").isin(STAGED_KINDS))
    return summary_from(payload_outcomes(staged), N.normalize_activities(staged, dedup=False))
