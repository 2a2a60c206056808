"""Which wearers the next scheduled sync has to fetch, and for which days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions.time import ntz
from strideline.schemas import STAGED_KINDS

#: Days fetched for a wearer without any successful fetch.
FIRST_SYNC_DAYS = 7


def sync_plan(settings: DataFrame, wearers: DataFrame, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per enabled wearer who is due at ``now`` by their own frequency, with the days to fetch.

    ``settings`` hold one record per user. Due is who has no successful fetch
    since the start of the hour, of the day, or of the day six days ago. The days
    go on where the requested dates of successful fetches end, up to yesterday.
    """
    today = dt.datetime.combine(now.date(), dt.time())
    yesterday = F.lit(now.date() - dt.timedelta(days=1))
    given = F.lower(F.btrim("sync_frequency", F.lit(" \t\r\n")))
    frequency = F.when(given.isin("hourly", "weekly"), given).otherwise(F.lit("daily"))
    enabled = settings.where(F.coalesce("sync_enabled", F.lit(True))).select("user_id", frequency.alias("frequency"))
    enabled = enabled.join(wearers.select("user_id"), "user_id", "left_semi")

    succeeded = raw.where(F.col("kind").isin(STAGED_KINDS) & F.col("error").isNull() & (F.col("fetched_at") <= ntz(now)))
    fetched = succeeded.groupBy("user_id").agg(F.max("fetched_at").alias("last_fetched_at"), F.max("date").alias("last_date"))
    since = (
        F.when(F.col("frequency") == "hourly", ntz(now.replace(minute=0, second=0, microsecond=0)))
        .when(F.col("frequency") == "weekly", ntz(today - dt.timedelta(days=6)))
        .otherwise(ntz(today))
    )
    due = enabled.join(fetched, "user_id", "left").where(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < since))
    first = F.when(F.col("last_date").isNull(), F.date_sub(yesterday, FIRST_SYNC_DAYS - 1)).otherwise(F.least(F.date_add("last_date", 1), yesterday))
    return due.select("user_id", "frequency", "last_fetched_at", first.alias("from_date"), yesterday.alias("to_date"))
