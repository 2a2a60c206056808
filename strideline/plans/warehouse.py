"""The tables a sync writes: six staging tables, the reject quarantine and the stored daily metrics.

All tables are Parquet under one root. Tables with a ``date`` column are
partitioned by a period of that date (``grain``: calendar month by default,
or day), so replay checks and rewrites touch only the periods a batch holds.
Months keep the number of partitions small for a modest fleet; with many
users a day's rows fill a partition well and ``grain="day"`` bounds each
upsert's rewrite to the days it touches. Staged activities have no date key
(an activity's day is its own start), so they are partitioned by a hash
bucket of ``user_id``, and the replay check of a batch reads the stored keys
of its users' buckets only. Appends are idempotent: a row whose key is
already stored is skipped, so replaying a batch (as a restarted stream does)
adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from strideline import schemas
from strideline.operators.staging import TRACE_COLUMNS
from strideline.operators.upsert import upsert_daily_metrics
from strideline.plans.parted import PartedTables
from strideline.sources.stored import read_table

PERIOD = "period"
BUCKET = "bucket"
#: Hash buckets of user ids for tables without a date key.
USER_BUCKETS = 16

#: Table name -> (schema, key columns, partition column).
TABLES: dict[str, tuple[StructType, list[str], str]] = {
    "staged_activities": (schemas.STAGED_ACTIVITIES, ["user_id", "activity_id"], BUCKET),
    "staged_heart_rate": (schemas.STAGED_HEART_RATE, ["user_id", "date"], PERIOD),
    "staged_sleep": (schemas.STAGED_SLEEP, ["user_id", "date"], PERIOD),
    "staged_daily_stats": (schemas.STAGED_DAILY_STATS, ["user_id", "date"], PERIOD),
    "staged_stress_log": (schemas.STAGED_STRESS, ["user_id", "date", "extracted_at"], PERIOD),
    "staged_body_composition_log": (schemas.STAGED_BODY_COMPOSITION, ["user_id", "date", "extracted_at"], PERIOD),
    "conform_rejects": (schemas.REJECTS, ["fetch_id", "position"], PERIOD),
    "daily_metrics": (schemas.DAILY_METRICS, ["user_id", "date"], PERIOD),
}


def user_bucket(user_id) -> F.Column:
    """The hash bucket of a user id."""
    return F.pmod(F.xxhash64(user_id), F.lit(USER_BUCKETS)).cast("int")


class Warehouse(PartedTables):
    """Staging and metrics tables under ``root``, partitioned by ``grain`` (``month`` or ``day``)."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "month"):
        if grain not in ("month", "day"):
            raise ValueError("grain must be 'month' or 'day'")
        super().__init__(spark, root)
        self.grain = grain

    def period_of(self, date_col) -> F.Column:
        return F.trunc(date_col, "MM") if self.grain == "month" else date_col

    def _periods(self, df: DataFrame) -> list:
        """Distinct periods of ``df``'s dates; their number is bounded by the calendar, not by the data."""
        rows = df.select(self.period_of(F.col("date")).alias("p")).where(F.col("p").isNotNull()).distinct().collect()
        return [r[0] for r in rows]

    def _partition_value(self, partition: str) -> F.Column:
        return self.period_of(F.col("date")) if partition == PERIOD else user_bucket(F.col("user_id"))

    def stored(self, name: str) -> DataFrame:
        """A table with all columns it is stored with, the one it is partitioned by last."""
        schema, _, partition = TABLES[name]
        trace = [StructField("fetch_id", LongType()), StructField("position", IntegerType())] if name == "staged_activities" else []
        dtype = DateType() if partition == PERIOD else IntegerType()
        return read_table(self.spark, self.path(name), StructType([*schema.fields, *trace, StructField(partition, dtype)]))

    def _read(self, name: str, parts: list | None = None, traced: bool = False) -> DataFrame:
        schema, _, partition = TABLES[name]
        stored = self.stored(name)
        if parts is not None:
            stored = stored.where(F.col(partition).isin(parts))
        return stored.select(*[f.name for f in schema.fields], *TRACE_COLUMNS * traced)

    def _parts(self, df: DataFrame, partition: str) -> list:
        """Distinct partition values of ``df``'s rows (bounded by the calendar or the bucket count)."""
        if partition == PERIOD:
            return self._periods(df)
        return [r[0] for r in df.select(user_bucket(F.col("user_id")).alias("b")).distinct().collect()]

    def read(self, name: str) -> DataFrame:
        return self._read(name)

    def read_touched(self, name: str, days: DataFrame) -> DataFrame:
        """The partitions of a table that the ``(user_id, date)`` pairs of ``days`` fall in."""
        return self._read(name, self._parts(days, TABLES[name][2]))

    def read_for_users(self, name: str, users: DataFrame, buckets: list | None = None) -> DataFrame:
        """Rows of ``users`` (a frame of ``user_id``); a bucketed table reads only the given buckets."""
        partition = TABLES[name][2]
        stored = self._read(name, buckets if partition == BUCKET else None)
        return stored.join(users.select("user_id"), "user_id", "left_semi")

    def _write(self, df: DataFrame, path: str, mode: str, partition: str) -> None:
        # Rebalance on the partition column: each task writes whole partitions
        # (few files per partition), and adaptive execution splits a partition
        # that is too large for one task.
        df = df.withColumn(partition, self._partition_value(partition)).hint("rebalance", partition)
        df.write.mode(mode).partitionBy(partition).parquet(path)

    def periods_of(self, df: DataFrame) -> list:
        """The partitions that rows with ``df``'s dates fall in."""
        return self._periods(df)

    def append_new(self, name: str, rows: DataFrame, periods: list | None = None) -> None:
        """Append the rows whose key is not stored yet (NULL keys compare equal to stored NULL keys).

        Staged activities come with ``TRACE_COLUMNS``: those without an id never
        conflict, and a replayed one is known by its fetch and position.

        ``periods``, when known, must cover the rows' dates; the stored keys
        are then read from those partitions only without a pass over the rows.
        """
        schema, key, partition = TABLES[name]
        traced = name == "staged_activities"
        rows = rows.select(*[f.name for f in schema.fields], *TRACE_COLUMNS * traced)
        parts = periods if (periods is not None and partition == PERIOD) else self._parts(rows, partition)
        if not parts:
            return
        stored = self._read(name, parts, traced)
        if traced:
            keyed = rows.where(F.col("activity_id").isNotNull())
            unkeyed = rows.where(F.col("activity_id").isNull())
            stored_keys = stored.where(F.col("activity_id").isNotNull()).select(*key)
            new = keyed.join(stored_keys, key, "left_anti")
            stored_unkeyed = stored.where(F.col("activity_id").isNull()).select(*TRACE_COLUMNS)
            new = new.unionByName(unkeyed.join(stored_unkeyed, TRACE_COLUMNS, "left_anti"))
        else:
            stored_keys = stored.select(*key)
            cond = [rows[c].eqNullSafe(stored_keys[c]) for c in key]
            new = rows.join(stored_keys, cond, "left_anti")
        self._write(new, self.path(name), "append", partition)

    def init_metrics(self, store: DataFrame) -> None:
        """Start the stored metrics table from an existing store, unless it exists already."""
        if self.read("daily_metrics").limit(1).count() == 0:
            self._write(store.select(*schemas.METRIC_COLUMNS), self.path("daily_metrics"), "overwrite", PERIOD)

    def merge_days(self, name: str, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], periods: Sequence = ()) -> None:
        """Merge ``updates``, which have a ``date``, into a table kept by period, rewriting only the periods they touch.

        ``merge`` takes the stored rows of those periods, and of any further
        ``periods``, and the updates. If the swap is interrupted, the next
        replacement finishes it first.
        """
        self.finish_interrupted_swaps()
        updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            periods = list({*self._periods(updates), *periods})
            if not periods:
                return
            merged = merge(self._read(name, periods), updates).select(*TABLES[name][0].names)
            self.replace_parts(name, merged.withColumn(PERIOD, self._partition_value(PERIOD)), PERIOD)
        finally:
            updates.unpersist()

    def upsert_metrics(self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] = upsert_daily_metrics) -> None:
        """Merge ``updates`` into the stored metrics, by default as an upsert.

        Rows of other users on those dates are carried along and other dates are
        not rewritten.
        """
        self.merge_days("daily_metrics", updates.select(*schemas.METRIC_COLUMNS), merge)
