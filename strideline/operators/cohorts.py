"""Wearers compared with others: retention by enrolment month, and scores among people of similar age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wearer_retention(wearers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How many wearers of each enrolment month have a usable fetch for each later month, up to the latest requested one.

    ``outcomes`` needs ``user_id, date, outcome``. A wearer may pause and return.
    """
    month = lambda c: F.to_date(F.trunc(c, "MM"))
    enrolled = wearers.select("user_id", month("enrolled_at").alias("cohort_month")).distinct()
    last = outcomes.agg(month(F.max("date"))).first()[0]
    sizes = enrolled.groupBy("cohort_month").agg(F.count("*").alias("wearers")).where(F.col("cohort_month") <= F.lit(last))
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    rows = sizes.select("cohort_month", "wearers", F.explode(F.sequence(F.lit(0), since(F.lit(last)))).alias("months_since"))
    active = outcomes.where(F.col("outcome").isin("ok", "empty")).select("user_id", month("date").alias("month")).distinct()
    active = active.join(enrolled, "user_id").where(F.col("month") >= F.col("cohort_month")).withColumn("months_since", since(F.col("month")))
    active = active.groupBy("cohort_month", "months_since").agg(F.count("*").alias("active"))
    joined = rows.join(active, ["cohort_month", "months_since"], "left")
    return joined.select("cohort_month", "months_since", "wearers", F.coalesce("active", F.lit(0).cast("long")).alias("active"))


def peer_standing(latest: DataFrame, aging: DataFrame, wearers: DataFrame) -> DataFrame:
    """Rank of each wearer's latest longevity score within their decade of age, and the share of peers at or above it.

    Equal scores share a rank. There are few distinct scores, so peers are
    counted by score first and no age group is sorted in one task.
    """
    scored = latest.where("longevity_score is not null").select("user_id", "date", "longevity_score")
    scored = scored.join(wearers.select("user_id").distinct(), "user_id", "left_semi").join(aging.select("user_id", "date", "chronological_age"), ["user_id", "date"])
    scored = scored.withColumn("age_group", (F.floor(F.col("chronological_age") / 10) * 10).cast("int"))
    counts = scored.groupBy("age_group", "longevity_score").agg(F.count("*").alias("n"))
    group = Window.partitionBy("age_group")
    higher = F.coalesce(F.sum("n").over(group.orderBy(F.desc("longevity_score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("age_group", "longevity_score", F.sum("n").over(group).alias("peers"), (higher + 1).alias("rank"))
    standing = scored.join(counts, ["age_group", "longevity_score"])
    top = F.lit(100.0) * F.col("rank") / F.col("peers")
    return standing.select("user_id", "date", "longevity_score", "age_group", "peers", "rank", top.alias("top_percent"))
