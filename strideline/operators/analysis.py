"""Tables for analysis: the wide daily table, habits against resting rate, overlapping activities and personal ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.functions.fence import fence
from strideline.functions.json import parse_json
from strideline.functions.running import with_running_max
from strideline.functions.time import clock_seconds
from strideline.operators.metrics import BASE_AGE

_DAY = 86_400


def daily_health_table(
    heart_rate: DataFrame, sleep: DataFrame, daily_stats: DataFrame, stress_log: DataFrame, body_log: DataFrame, activities: DataFrame
) -> DataFrame:
    """One row per user and day found in any staged table, with all its measures.

    Of a log the row extracted last counts, as a whole. Activities belong to the
    day they start on; those without a start are left out. All sources meet in
    one grouping, so each day is shuffled once per source.
    """
    sources = {"heart_rate": heart_rate, "sleep": sleep, "stats": daily_stats, "stress": stress_log, "body": body_log}
    measures = {name: [c for c in rows.columns if c not in ("user_id", "date", "extracted_at")] for name, rows in sources.items()}
    active = activities.where(F.col("start_time").isNotNull()).groupBy("user_id", F.to_date("start_time").alias("date"))
    active = active.agg(F.count("*").alias("n"), F.sum("distance_meters").alias("metres"), F.sum("duration_seconds").alias("seconds"))
    rows = active.select("user_id", "date", F.struct("n", "metres", "seconds").alias("active"))
    for name, source in sources.items():
        day = source.select("user_id", "date", F.struct("extracted_at", *measures[name]).alias(name))
        rows = rows.unionByName(day, allowMissingColumns=True)
    days = rows.groupBy("user_id", "date").agg(*[F.max(name).alias(name) for name in ("active", *sources)])
    or_zero = lambda field: F.coalesce(F.col(f"active.{field}"), F.lit(0))
    return days.select(
        "user_id",
        "date",
        *[F.col(f"{name}.{c}").alias(c) for name in sources for c in measures[name]],
        or_zero("n").cast("bigint").alias("activities_count"),
        F.round(or_zero("metres") / F.lit(1000), 2).cast("decimal(20,2)").alias("total_distance_km"),
        F.round(or_zero("seconds").cast("decimal(20,0)") / F.lit(60), 0).cast("bigint").alias("total_activity_duration_minutes"),
    )


#: Habits and the columns of the daily table that measure them.
HABITS = {"steps": "total_steps", "training": "total_activity_duration_minutes", "sleep": "total_sleep_seconds", "stress": "avg_stress_level"}
#: Fewest pairs of days that a correlation is stated for.
LEAST_DAYS = 14


def habit_correlations(days: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Per user and habit, its correlation with the next day's resting rate; NULL if either never changes.

    A zero rate and a negative stress level are not measured. A user has one
    row per day, so what is ordered per user is bounded by the calendar.
    """
    in_order = Window.partitionBy("user_id").orderBy("date")
    rate = F.when(F.lead("date").over(in_order) == F.date_add("date", 1), F.lead("resting_heart_rate").over(in_order))
    habits = F.array(*[F.struct(F.lit(habit).alias("habit"), F.col(c).cast("double").alias("value")) for habit, c in HABITS.items()])
    pairs = days.select("user_id", rate.cast("double").alias("rate"), habits.alias("habits")).where("rate != 0")
    pairs = pairs.select("user_id", "rate", F.inline("habits")).where("value is not null and (habit != 'stress' or value >= 0)")
    spread = F.stddev_pop("value") * F.stddev_pop("rate")
    found = pairs.groupBy("user_id", "habit").agg(
        F.count("*").alias("days"), F.round(F.try_divide(F.covar_pop("value", "rate"), spread), 6).alias("correlation")
    )
    return found.where(F.col("days") >= least_days)


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Pairs of activities of one user that share time, the one that starts earlier first.

    The later one starts while the earlier one runs. So each activity is listed
    under every day it runs on and looked up by the day another starts on: a
    user's activities are compared within a day, never all with all.
    """
    timed = activities.where("activity_id is not null and start_time is not null and duration_seconds > 0")
    timed = timed.select("user_id", "activity_id", clock_seconds(F.col("start_time")).alias("begin"), "duration_seconds")
    day = lambda seconds: F.floor(seconds / _DAY)
    first = timed.select(
        "user_id",
        F.col("activity_id").alias("first_activity_id"),
        F.col("begin").alias("first_begin"),
        F.col("duration_seconds").alias("first_seconds"),
        F.explode(F.sequence(day(F.col("begin")), day(F.col("begin") + F.col("duration_seconds") - 1))).alias("day"),
    )
    second = timed.select("user_id", F.col("activity_id").alias("second_activity_id"), "begin", "duration_seconds", day(F.col("begin")).alias("day"))
    first_end = F.col("first_begin") + F.col("first_seconds")
    earlier = (F.col("first_begin") < F.col("begin")) | ((F.col("first_begin") == F.col("begin")) & (F.col("first_activity_id") < F.col("second_activity_id")))
    shared = F.least(first_end, F.col("begin") + F.col("duration_seconds")) - F.col("begin")
    pairs = first.join(second, ["user_id", "day"]).where(earlier & (F.col("begin") < first_end))
    return pairs.select(
        "user_id",
        "first_activity_id",
        "second_activity_id",
        shared.alias("overlap_seconds"),
        (shared / F.least("first_seconds", "duration_seconds")).alias("overlap_share"),
    )


def body_state_by_activity(activities: DataFrame, body_log: DataFrame) -> DataFrame:
    """Each activity with an id and its user's latest weigh-in up to its day, however old.

    A weigh-in is a log row with a weight; of several on a day the one extracted
    last counts, as a whole. Activities and weigh-ins of a user stand in one
    sequence of days, and the latest weigh-in is carried forward in it, so a
    long history is neither joined with itself nor sorted in one task.
    """
    measures = ["weight_kg", "body_fat_percentage", "muscle_mass_kg"]
    known = activities.where("activity_id is not null").select("user_id", F.struct("activity_id", "start_time").alias("activity"))
    known = known.withColumn("date", F.to_date("activity.start_time"))
    weighed = body_log.where("weight_kg is not null").select("user_id", F.struct("date", "extracted_at", *measures).alias("weigh_in"), "date")
    days = known.where("date is not null").unionByName(weighed, allowMissingColumns=True)
    # A weigh-in comes before the activities of its day.
    days = days.withColumn("place", F.struct("date", F.col("activity").isNotNull().alias("trains"))).withColumn("part", F.trunc("date", "year"))
    days = with_running_max(days, "user_id", "part", "place", F.col("weigh_in"), "latest", current=True).where("activity is not null")
    undated = known.where("date is null").withColumn("latest", F.lit(None).cast(days.schema["latest"].dataType))
    return days.select(undated.columns).union(undated).select(
        "user_id",
        "activity.*",
        F.col("latest.date").alias("weigh_in_date"),
        F.datediff("date", "latest.date").alias("days_since"),
        *[f"latest.{m}" for m in measures],
    )


def birth_dates(account: DataFrame) -> DataFrame:
    """``user_id`` and ``birth_date`` from each user's latest settings that hold a valid one."""
    settings = account.where((F.col("kind") == "user_settings") & F.col("error").isNull())
    settings = fence(settings.select("user_id", "fetched_at", "fetch_id", parse_json(F.col("payload")).alias("v")), ["v"])
    given = F.try_variant_get("v", "$.userData.birthDate", "variant")
    text = F.when(F.schema_of_variant(given) == "STRING", F.try_variant_get(given, "$", "string"))
    born = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    dated = settings.select("user_id", "fetched_at", "fetch_id", born.alias("birth_date")).where("birth_date is not null")
    return dated.groupBy("user_id").agg(F.max_by("birth_date", F.struct("fetched_at", "fetch_id")).alias("birth_date"))


def personal_aging(metrics: DataFrame, account: DataFrame, default_age: int = BASE_AGE) -> DataFrame:
    """Aging of every stored day against the user's own age on it; ``default_age`` where no birth date is known.

    Someone born on 29 February completes a year on 1 March in common years.
    """
    of_year = lambda date: F.month(date) * 100 + F.day(date)
    years = F.year("date") - F.year("birth_date") - (of_year("date") < of_year("birth_date")).cast("int")
    age = F.when(years >= 1, years).otherwise(F.lit(default_age))
    rate = F.col("resting_heart_rate").cast("bigint")
    tenths = F.when(rate != 0, rate - 50).otherwise(F.lit(0)) - 2 * F.col("activities_count").cast("bigint")
    older = (tenths.cast("decimal(12,0)") / F.lit(10)).cast("decimal(12,1)")
    aged = metrics.join(birth_dates(account), "user_id", "left").select("user_id", "date", age.alias("chronological_age"), older.alias("older"))
    return aged.select(
        "user_id",
        "date",
        "chronological_age",
        (F.col("chronological_age") + F.col("older")).cast("decimal(12,1)").alias("biological_age"),
        (F.lit(0) - F.col("older")).cast("decimal(12,1)").alias("years_gained"),
        (F.col("older").cast("double") / F.col("chronological_age")).alias("aging_velocity"),
    )
