"""Erase users from every stored table, as a deletion request demands."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strideline import schemas
from strideline.plans.warehouse import BUCKET, TABLES, Warehouse, user_bucket
from strideline.sources.stored import read_table

#: Stored copies of the landed tables, kept by user bucket.
LANDED = {
    "raw_fetches": schemas.RAW_FETCHES,
    "account_fetches": schemas.ACCOUNT_FETCHES,
    "wearers": schemas.WEARERS,
    "sync_settings": schemas.SYNC_SETTINGS,
}
#: The stored metrics, and the name under which they are reported.
METRICS, METRICS_REPORTED = "daily_metrics", "daily_metrics_store"

REPORT = "table_name string, removed_rows bigint, kept_rows bigint"


def keep_landed(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Store a landed table in the warehouse, by user bucket, so that an erasure rewrites only its users' buckets."""
    rows.withColumn(BUCKET, user_bucket(F.col("user_id"))).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(warehouse.path(name))


def stored_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """A landed or other table of the warehouse with all its columns, the one it is partitioned by last."""
    if name not in LANDED:
        return warehouse.stored(name)
    return read_table(warehouse.spark, warehouse.path(name), StructType([*LANDED[name].fields, StructField(BUCKET, IntegerType())]))


def _request(warehouse: Warehouse, user_ids: Iterable[int]) -> tuple[DataFrame, list[str]]:
    """The users of this request and of earlier ones that were not finished, and the folders of these requests."""
    spark, folder = warehouse.spark, f"{warehouse.root}/_erasures"
    ids = spark.createDataFrame([(int(u),) for u in user_ids], "user_id bigint")
    ids.write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    fs, path = warehouse.file_system(folder)
    requests = [status.getPath().toString() for status in fs.listStatus(path)]
    open_requests = [r for r in requests if warehouse.exists(f"{r}/_SUCCESS") and not warehouse.exists(f"{r}/_ERASED")]
    return spark.read.schema("user_id bigint").parquet(*open_requests).distinct(), open_requests


def _erase_from(warehouse: Warehouse, name: str, users: DataFrame) -> tuple[int, int]:
    """Rewrite the partitions of one table that hold any of ``users`` without them; the rows removed and kept."""
    stored = stored_rows(warehouse, name)
    partition = stored.columns[-1]
    listed = stored.join(users, "user_id", "left_semi")
    removed, total = listed.count(), stored.count()
    if removed:
        touched = listed.select(partition).distinct()
        parts = [r[0] for r in touched.collect()]  # bounded by the calendar or the number of buckets
        inside = F.col(partition).isin([p for p in parts if p is not None])
        inside = inside | F.col(partition).isNull() if None in parts else inside
        warehouse.replace_parts(name, stored.where(inside).join(users, "user_id", "left_anti").select(stored.columns), partition, touched)
    return removed, total - removed


def erase_users(warehouse: Warehouse, user_ids: Iterable[int]) -> DataFrame:
    """Remove all rows of ``user_ids`` from the landed tables, the staged tables, the quarantine and the stored metrics.

    Returns ``table_name, removed_rows, kept_rows`` for the landed tables and the
    stored metrics. Rows without a user stay, and so do copies of other users'
    rows. Only partitions that hold a listed user are rewritten.

    The request is stored before the first table is touched. If a run stops on
    the way, the next one, whatever its own users, finishes it: a table that was
    being swapped is completed first, and the users of all open requests are
    removed together. A second run finds nothing to remove.
    """
    warehouse.finish_interrupted_swaps()
    users, requests = _request(warehouse, user_ids)
    counts = {name: _erase_from(warehouse, name, users) for name in (*LANDED, METRICS, *[t for t in TABLES if t != METRICS])}
    for request in requests:
        warehouse.mark(f"{request}/_ERASED")
    report = [(METRICS_REPORTED if name == METRICS else name, *counts[name]) for name in (*LANDED, METRICS)]
    return warehouse.spark.createDataFrame(report, REPORT)
