"""Training load: how fit and how tired a user's training makes them, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days over which a day's training fades from fatigue and from fitness.
FATIGUE_DAYS, FITNESS_DAYS = 7, 42

#: Length of the periods that days are summed in. What fades for a whole period is below a double's precision.
_PERIOD = 2048


def _after_training(minutes: Column, age: Column, days: int, window) -> Column:
    """The average on a training day; ``age`` counts days from the start of the period, negative for the one before.

    ``f + (m - f) / n`` for each day is the sum of every ``m / n``, faded by
    ``1 - 1 / n`` a day. Growing each term by its age instead makes it one
    running sum, faded to the present day at the end.
    """
    fade = F.lit(1 - 1 / days)
    return F.sum(minutes / days * F.pow(fade, -age)).over(window) * F.pow(fade, age)


def training_load(activities: DataFrame, as_of: dt.date) -> DataFrame:
    """Fatigue and fitness per user and calendar day, from the first activity to the day before ``as_of``.

    Both are fading averages of the minutes trained a day, over seven and 42
    days, and start at 0. Rest days have a row too. An activity belongs to the
    day it starts on; one without a start is left out, one without a duration
    counts as 0 minutes.
    """
    started = activities.where(F.col("start_time") < F.lit(as_of).cast("timestamp_ntz"))
    trained = started.groupBy("user_id", F.to_date("start_time").alias("date")).agg(
        (F.coalesce(F.sum("duration_seconds"), F.lit(0)) / 60).alias("minutes")
    )
    following = F.lead("date", 1, as_of).over(Window.partitionBy("user_id").orderBy("date"))
    period = F.floor(F.unix_date("date") / _PERIOD)
    # Each day counts in its own period and, faded, in the next.
    counted = trained.withColumn("following", following).withColumn("period", F.explode(F.array(period, period + 1)))
    counted = counted.withColumn("age", F.unix_date("date") - F.col("period") * _PERIOD)
    window = Window.partitionBy("user_id", "period").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    averages = {
        "fatigue": _after_training(F.col("minutes"), F.col("age"), FATIGUE_DAYS, window),
        "fitness": _after_training(F.col("minutes"), F.col("age"), FITNESS_DAYS, window),
    }
    own = counted.withColumns(averages).where("age >= 0")
    days = own.select("*", F.posexplode(F.sequence("date", F.date_sub("following", 1))).alias("rest", "day"))
    return days.select(
        "user_id",
        F.col("day").alias("date"),
        F.when(F.col("rest") == 0, F.col("minutes")).otherwise(0.0).alias("minutes"),
        (F.col("fatigue") * F.pow(F.lit(1 - 1 / FATIGUE_DAYS), "rest")).alias("fatigue"),
        (F.col("fitness") * F.pow(F.lit(1 - 1 / FITNESS_DAYS), "rest")).alias("fitness"),
    )
