"""Stretches of time in a user's history: training with overlaps counted once, and periods of high stress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions.running import with_running_max
from strideline.functions.time import clock_seconds, from_clock_seconds
from strideline.operators.normalize import STRESS, typed_payloads

#: A reading from this level on counts as high stress.
HIGH_STRESS = 76
#: Readings further apart than so many minutes do not belong together.
MAX_GAP_MINUTES = 60

#: Seconds in the part of a history that is sorted as one (about a month).
_PART = 30 * 86_400
#: Times from year 1 to 9999, in milliseconds since 1970.
_CALENDAR = (-62_135_596_800_000, 253_402_300_799_999)


def merged_activity_time(activities: DataFrame) -> DataFrame:
    """Training time per user and day with overlapping activities counted once.

    Activities that share time, also through others between them, form a block;
    one that starts as another ends does not. A block belongs to the day it
    starts on. Activities without a start or a positive duration are left out.
    A block begins where an activity starts no earlier than all before it end.
    """
    timed = activities.where("start_time is not null and duration_seconds > 0")
    timed = timed.select("user_id", clock_seconds(F.col("start_time")).alias("begin"), F.col("duration_seconds").cast("long").alias("seconds"))
    timed = timed.withColumn("part", F.floor(F.col("begin") / _PART))
    timed = with_running_max(timed, "user_id", "part", "begin", F.col("begin") + F.col("seconds"), "covered_until")
    opens = F.when(F.col("covered_until").isNull() | (F.col("begin") >= F.col("covered_until")), F.col("begin"))
    timed = with_running_max(timed.withColumn("opens", opens), "user_id", "part", "begin", F.col("opens"), "block", current=True)
    end = F.max(F.col("begin") + F.col("seconds"))
    blocks = timed.groupBy("user_id", "block").agg(F.count("*").alias("activities"), F.sum("seconds").alias("recorded"), end.alias("end"))
    days = blocks.groupBy("user_id", F.to_date(from_clock_seconds(F.col("block"))).alias("date"))
    active = F.sum(F.col("end") - F.col("block"))
    return days.agg(
        F.sum("activities").alias("activities"), F.count("*").alias("blocks"), active.alias("active_seconds"), (F.sum("recorded") - active).alias("repeated_seconds")
    )


def stress_readings(raw: DataFrame) -> DataFrame:
    """``user_id, time`` (milliseconds since 1970, UTC)`` , level`` of every measured reading in accepted stress payloads.

    A time that was delivered more than once counts as in the latest fetch,
    within it as last listed. Negative levels stand for "not measured".
    Elements that do not begin with two integers, and values that no timestamp
    or level can hold, are skipped.
    """
    payloads = typed_payloads(raw, STRESS, dedup=False).where("yields")
    series = F.try_variant_get("v", "$.stressValuesArray", "array<variant>")
    readings = payloads.select("user_id", "extracted_at", "fetch_id", F.posexplode(series).alias("position", "reading"))
    whole = lambda i: F.when(F.schema_of_variant(F.try_variant_get("reading", f"$[{i}]", "variant")) == "BIGINT", F.try_variant_get("reading", f"$[{i}]", "bigint"))
    readings = readings.select("user_id", whole(0).alias("time"), whole(1).try_cast("int").alias("level"), F.struct("extracted_at", "fetch_id", "position").alias("delivered"))
    readings = readings.where(F.col("time").between(*_CALENDAR) & F.col("level").isNotNull())
    return readings.groupBy("user_id", "time").agg(F.max_by("level", "delivered").alias("level")).where("level >= 0")


def stress_episodes(raw: DataFrame, min_level: int = HIGH_STRESS, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """The longest runs of successive readings of a user from ``min_level`` on, none more than ``max_gap`` minutes after the one before.

    Midnight does not end an episode; a lower reading or a longer gap does.
    """
    readings = stress_readings(raw).withColumn("part", F.floor(F.col("time") / (_PART * 1000)))
    # The greatest (time, level) before a reading is the reading just before it.
    readings = with_running_max(readings, "user_id", "part", "time", F.struct("time", "level"), "previous")
    goes_on = (F.col("previous.level") >= min_level) & (F.col("time") - F.col("previous.time") <= max_gap * 60_000)
    opens = F.when((F.col("level") >= min_level) & ~F.coalesce(goes_on, F.lit(False)), F.col("time"))
    readings = with_running_max(readings.withColumn("opens", opens), "user_id", "part", "time", F.col("opens"), "episode", current=True)
    episodes = readings.where(F.col("level") >= min_level).groupBy("user_id", "episode")
    episodes = episodes.agg(F.max("time").alias("last"), F.count("*").alias("readings"), F.max("level").alias("peak_level"))
    at = lambda millis: from_clock_seconds(F.col(millis) / F.lit(1000).cast("decimal(4,0)"))
    return episodes.select("user_id", at("episode").alias("start_time"), at("last").alias("end_time"), "readings", "peak_level")

