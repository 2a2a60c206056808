"""Daily roll-up and heuristic scores.

The scores are the simplified heuristics of a consumer dashboard, not medical
measures: a "biological age" moved by resting heart rate and activity count
around a base age, and a "longevity score" that falls with the distance of
that age from an ideal age. All arithmetic is exact decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline import schemas
from strideline.functions.time import ntz

#: Defaults of the heuristics.
BASE_AGE = 25
IDEAL_AGE = 22
SCORE_FLOOR = 70
SCORE_CEILING = 100


def _activity_days(activities: DataFrame) -> DataFrame:
    """Staged activities with the calendar day of their local start; NULL starts never match a day."""
    return activities.where(F.col("start_time").isNotNull()).select(
        "user_id",
        F.to_date("start_time").alias("date"),
        "activity_id",
        "distance_meters",
        "duration_seconds",
    )


def join_day_activities(heart_rate: DataFrame, activities: DataFrame, dates: Sequence | None = None) -> DataFrame:
    """Left join of each staged heart-rate day to the staged activities that start on it.

    An activity crossing midnight belongs to its start day. A heart-rate day
    without activities gives one row with ``matched`` false.
    """
    hr = heart_rate.select("user_id", "date", "resting_heart_rate")
    if dates is not None:
        hr = hr.where(F.col("date").isin(list(dates)))
    acts = _activity_days(activities).withColumn("matched", F.lit(True))
    joined = hr.join(acts, ["user_id", "date"], "left")
    return joined.select(
        "user_id",
        "date",
        "resting_heart_rate",
        F.coalesce("matched", F.lit(False)).alias("matched"),
        "activity_id",
        "distance_meters",
        "duration_seconds",
    )


def kilometres(metres_sum: Column) -> Column:
    """Metres summed to kilometres with two decimals, half away from zero; NULL counts as 0, a total beyond the column is NULL."""
    km = F.coalesce(metres_sum, F.lit(0).cast("decimal(20,2)")) / F.lit(1000)
    return F.round(km, 2).try_cast("decimal(10,2)")


def minutes(seconds_sum: Column) -> Column:
    """Seconds summed to whole minutes, half away from zero; NULL counts as 0, a total beyond the column is NULL."""
    secs = F.coalesce(seconds_sum, F.lit(0)).cast("decimal(20,0)")
    return F.round(secs / F.lit(60), 0).try_cast("int")


def daily_rollup(heart_rate: DataFrame, activities: DataFrame) -> DataFrame:
    """Activity count, kilometres and minutes per staged heart-rate day.

    Activities are aggregated per user and start day before the join; that is
    the same result as joining first because heart rate is unique per day, and
    it shuffles one row per day instead of one per activity.
    """
    per_day = (
        _activity_days(activities)
        .groupBy("user_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("distance_meters").alias("metres"),
            F.sum("duration_seconds").alias("seconds"),
        )
    )
    hr = heart_rate.select("user_id", "date", "resting_heart_rate")
    joined = hr.join(per_day, ["user_id", "date"], "left")
    return joined.select(
        "user_id",
        "date",
        "resting_heart_rate",
        F.coalesce("n", F.lit(0)).cast("int").alias("activities_count"),
        kilometres(F.col("metres")).alias("total_distance_km"),
        minutes(F.col("seconds")).alias("total_activity_duration_minutes"),
    )


def exact_age_of(resting: Column, count: Column, base_age=BASE_AGE) -> Column:
    """``base_age + (rate - 50) / 10 - count / 5``; a NULL or zero rate contributes nothing."""
    rate = resting.cast("decimal(12,0)")
    adjust = F.when(resting.isNull() | (resting == 0), F.lit(0).cast("decimal(12,1)")).otherwise((rate - F.lit(50)) / F.lit(10))
    return F.lit(base_age).cast("decimal(10,2)") + adjust - count.cast("decimal(12,0)") / F.lit(5)


def biological_age_of(resting: Column, count: Column, base_age=BASE_AGE) -> Column:
    """The age as stored; NULL where a rate is so extreme that it does not fit."""
    return exact_age_of(resting, count, base_age).try_cast("decimal(5,2)")


def longevity_score_of(age: Column, ideal_age=IDEAL_AGE) -> Column:
    """``floor(clamp(100 - 2 * |age - ideal|, 70, 100))``; NULL when the age is NULL."""
    raw = F.lit(100) - F.lit(2) * F.abs(age - F.lit(ideal_age).cast("decimal(10,2)"))
    clamped = F.least(F.lit(SCORE_CEILING), F.greatest(F.lit(SCORE_FLOOR), raw))
    return F.when(age.isNotNull(), F.floor(clamped).cast("int"))


def biological_age(rollup: DataFrame, base_age=BASE_AGE) -> DataFrame:
    """Heuristic biological age per rolled-up day."""
    return rollup.select(
        "user_id", "date", biological_age_of(F.col("resting_heart_rate"), F.col("activities_count"), base_age).alias("biological_age")
    )


def exact_age(rollup: DataFrame, base_age=BASE_AGE) -> DataFrame:
    """The age of each rolled-up day before it is narrowed for storage; an extreme rate has one too."""
    return rollup.select("user_id", "date", exact_age_of(F.col("resting_heart_rate"), F.col("activities_count"), base_age).alias("biological_age"))


def longevity_score(aged: DataFrame, ideal_age=IDEAL_AGE) -> DataFrame:
    """Longevity score per day from its biological age."""
    return aged.select("user_id", "date", longevity_score_of(F.col("biological_age"), ideal_age).alias("longevity_score"))


def score_days(rollup: DataFrame, now, base_age=BASE_AGE, ideal_age=IDEAL_AGE) -> DataFrame:
    """Rolled-up days in the stored metrics shape, scored and stamped with ``now``."""
    rate, count = F.col("resting_heart_rate"), F.col("activities_count")
    score = longevity_score_of(exact_age_of(rate, count, base_age), ideal_age)  # an extreme rate still has a score
    scored = rollup.select("*", biological_age_of(rate, count, base_age).alias("biological_age"), score.alias("longevity_score"))
    null_int = F.lit(None).cast("int")
    return scored.select(
        "user_id",
        "date",
        null_int.alias("total_steps"),
        null_int.alias("total_calories"),
        null_int.alias("active_calories"),
        "resting_heart_rate",
        null_int.alias("max_heart_rate"),
        "activities_count",
        "total_distance_km",
        "total_activity_duration_minutes",
        "biological_age",
        "longevity_score",
        ntz(now).alias("processed_at"),
    ).select(*schemas.METRIC_COLUMNS)


def daily_metrics(heart_rate: DataFrame, activities: DataFrame, now, base_age=BASE_AGE, ideal_age=IDEAL_AGE) -> DataFrame:
    """Score every user and day with staged heart rate, from that day's staged activities."""
    return score_days(daily_rollup(heart_rate, activities), now, base_age, ideal_age)


def aging_metrics(metrics: DataFrame, age=BASE_AGE) -> DataFrame:
    """Aging velocity (a ratio to chronological age) and years gained per stored day, as doubles."""
    a = F.col("biological_age").cast("double")
    known = a.isNotNull() & (a != 0)
    return metrics.select(
        "user_id",
        "date",
        F.when(known, (a - F.lit(float(age))) / F.lit(float(age))).otherwise(F.lit(0.0)).alias("aging_velocity"),
        F.when(known, F.lit(float(age)) - a).otherwise(F.lit(0.0)).alias("years_gained"),
    )


def exact_aging_velocity(age_col: Column, age=BASE_AGE) -> Column:
    """``(a - age) / age`` exactly, rounded half away from zero to three decimals; 0 for a NULL or zero age."""
    base = F.lit(age).cast("decimal(10,2)")
    v = F.round((age_col - base) / base, 3)
    return F.when(age_col.isNull() | (age_col == 0), F.lit(0).cast("decimal(5,3)")).otherwise(v.try_cast("decimal(5,3)"))


def insight_history(metrics: DataFrame, now, age=BASE_AGE) -> DataFrame:
    """Rows of the health-insights history table, one per stored day.

    Activity consistency and recovery have no defined formula and stay NULL.
    """
    stamp = ntz(now)
    return metrics.select(
        "user_id",
        "date",
        "biological_age",
        exact_aging_velocity(F.col("biological_age"), age).alias("aging_velocity"),
        "longevity_score",
        F.lit(None).cast("int").alias("activity_consistency"),
        F.lit(None).cast("int").alias("recovery_score"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
