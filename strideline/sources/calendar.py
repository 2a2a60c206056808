"""Date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days a manual backfill covers by default; the scheduled daily run covers one.
DEFAULT_BACKFILL_DAYS = 7


def backfill_dates(wearers: DataFrame, as_of, days: int = DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """For every wearer, the ``days`` dates ending the day before ``as_of``; ``days <= 0`` gives none."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    users = wearers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    if days <= 0:
        return users.select("user_id", F.lit(None).cast("date").alias("date")).limit(0)
    back = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(int(days)))).alias("back"))
    return back.select("user_id", F.date_sub(F.lit(as_of), F.col("back")).alias("date"))
