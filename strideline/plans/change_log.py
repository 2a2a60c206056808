"""Upserts of the stored metrics that also log every value they change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strideline import schemas
from strideline.operators.changes import CHANGES, metric_changes
from strideline.plans.warehouse import Warehouse
from strideline.sources.stored import read_table

LOG = "metric_changes"


def read_changes(warehouse: Warehouse) -> DataFrame:
    """All logged changes of the stored metrics."""
    schema = warehouse.spark.createDataFrame([], f"{CHANGES}, run string").schema
    return read_table(warehouse.spark, warehouse.path(LOG), schema).drop("run")


def _apply(warehouse: Warehouse, folder: str) -> None:
    """Log and upsert what a run wrote to ``folder``; doing so again changes nothing."""
    run = folder.rsplit("/", 1)[1]
    warehouse.spark.read.parquet(f"{folder}/changes").write.mode("overwrite").parquet(f"{warehouse.path(LOG)}/run={run}")
    warehouse.upsert_metrics(warehouse.spark.read.parquet(f"{folder}/updates"))
    warehouse.mark(f"{folder}/_APPLIED")


def finish_logged_upserts(warehouse: Warehouse) -> None:
    """Complete upserts that stopped after their changes were known."""
    fs, folder = warehouse.file_system(f"{warehouse.root}/_logged_upserts")
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        run = status.getPath().toString()
        if warehouse.exists(f"{run}/changes/_SUCCESS") and not warehouse.exists(f"{run}/_APPLIED"):
            _apply(warehouse, run)


def upsert_logged(warehouse: Warehouse, updates: DataFrame, now) -> None:
    """Upsert ``updates`` into the stored metrics and append every changed value to the log.

    The updates and their changes are written down first and then applied. A run
    that stops before both are written has changed nothing; one that stops later
    is completed by the next, so the log holds each change once and always
    leads from the old metrics to the new.
    """
    warehouse.finish_interrupted_swaps()
    finish_logged_upserts(warehouse)
    folder = f"{warehouse.root}/_logged_upserts/{uuid.uuid4().hex[:12]}"
    updates.select(*schemas.METRIC_COLUMNS).write.parquet(f"{folder}/updates")
    updates = warehouse.spark.read.parquet(f"{folder}/updates")
    stored = warehouse.read_touched("daily_metrics", updates)
    metric_changes(stored, updates, now).write.parquet(f"{folder}/changes")
    _apply(warehouse, folder)
