"""Distinct active users of weeks and months, from small sketches kept per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of 2 ** 14 buckets errs by less than 1 % typically, and is exact for small sets.
SKETCH_BITS = 14


def daily_summaries(outcomes: DataFrame) -> DataFrame:
    """``date`` and ``sketch``: the users with a usable fetch for each requested day, in a few kilobytes at most."""
    active = outcomes.where(F.col("outcome").isin("ok", "empty") & F.col("user_id").isNotNull())
    return active.groupBy("date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch"))


def period_counts(summaries: DataFrame) -> DataFrame:
    """Approximate distinct users per week (from Monday) and calendar month; who is active on several days counts once."""
    starts = F.array(*[F.struct(F.lit(period).alias("period"), F.to_date(F.date_trunc(period, "date")).alias("start_date")) for period in ("week", "month")])
    periods = summaries.select(F.explode(starts).alias("of"), "sketch").select("of.*", "sketch")
    return periods.groupBy("period", "start_date").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
