"""Changes of the stored daily metrics: what an upsert alters, and how a log of it is replayed or undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions.time import ntz
from strideline.schemas import METRIC_COLUMNS, UPSERT_REPLACED

#: The stored measures whose changes are logged.
LOGGED = [c for c in UPSERT_REPLACED if c != "processed_at"]

CHANGES = (
    "user_id bigint, date date, column_name string, change string, "
    "old_value decimal(12,2), new_value decimal(12,2), changed_at timestamp_ntz"
)

_DAY = ["user_id", "date"]


def metric_changes(stored: DataFrame, updates: DataFrame, now) -> DataFrame:
    """One row per day and measure that upserting ``updates`` into ``stored`` changes.

    A day that was not stored is ``inserted`` and has no old values; any other is
    ``updated``. NULL equals NULL and differs from every number.
    """
    number = lambda c: F.col(c).cast("decimal(12,2)")
    before = stored.select(*_DAY, F.struct(*[number(c).alias(c) for c in LOGGED]).alias("old"))
    joined = updates.select(*_DAY, *LOGGED).join(before, _DAY, "left")
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), number(c).alias("new_value")) for c in LOGGED]
    change = F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change")
    rows = joined.select(*_DAY, change, F.explode(F.array(*values)).alias("of")).select(*_DAY, "of.column_name", "change", "of.old_value", "of.new_value")
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).withColumn("changed_at", ntz(now))


def _with_logged_values(stored: DataFrame, log: DataFrame, pick, value: str) -> DataFrame:
    """``stored`` with each logged measure's ``value`` of the change that ``pick`` chooses by time, and that change's kind."""
    chosen = [pick(F.when(F.col("column_name") == c, F.struct("changed_at", value))).alias(f"logged_{c}") for c in LOGGED]
    days = log.groupBy(*_DAY).agg(*chosen, F.min(F.struct("changed_at", "change"))["change"].alias("first_change"))
    joined = stored.join(days, _DAY, "full_outer")
    types = dict(stored.dtypes)
    logged = {c: F.when(F.col(f"logged_{c}").isNotNull(), F.col(f"logged_{c}.{value}").cast(types[c])).otherwise(F.col(c)) for c in LOGGED}
    return joined.withColumns(logged)


def replay_changes(stored: DataFrame, log: DataFrame) -> DataFrame:
    """The metrics after the logged changes, from those before; ``processed_at`` stays as it was."""
    return _with_logged_values(stored, log, F.max, "new_value").select(*METRIC_COLUMNS)


def undo_changes(stored: DataFrame, log: DataFrame) -> DataFrame:
    """The metrics before the logged changes, from those after; pass the log's rows since the time to return to."""
    undone = _with_logged_values(stored, log, F.min, "old_value")
    return undone.where(~F.col("first_change").eqNullSafe(F.lit("inserted"))).select(*METRIC_COLUMNS)
