"""Streaming sync, streaming activity staging, and the streaming refresh of serving tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.operators import staging
from strideline.plans.serving_tables import ServingTables
from strideline.plans.sync import sync_batch
from strideline.plans.warehouse import Warehouse
from strideline.streaming.landing import landing_stream, run_available


def _now(now):
    return now if now is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def sync_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str, now=None, files_per_trigger=None,
                processing_time=None):
    """Consume newly landed fetches: stage them, rescore only the days they touch, upsert stored metrics.

    Each micro-batch goes through :func:`sync_batch`, whose writes skip stored
    keys, so a micro-batch replayed after a failure changes nothing.
    """

    def apply(batch: DataFrame, _batch_id: int) -> None:
        sync_batch(batch, warehouse, _now(now), summary=False)

    writer = landing_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(apply)
    return run_available(writer, checkpoint, processing_time)


def stream_stage_activities(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str, files_per_trigger=None,
                            processing_time=None):
    """Continuously stage activities; the first write of each activity id wins, across restarts and replays."""

    def apply(batch: DataFrame, _batch_id: int) -> None:
        warehouse.append_new("staged_activities", staging.staged_activities_from(batch, traced=True))

    writer = landing_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(apply)
    return run_available(writer, checkpoint, processing_time)


def refresh_serving(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    serving_tables: ServingTables,
    wearers: DataFrame,
    checkpoint: str,
    now=None,
    files_per_trigger=None,
    processing_time=None,
):
    """Streaming sync that also keeps the overview, recent-activity and insight tables current.

    After each micro-batch only the users it touched are recomputed; the
    serving tables start from a full computation.
    """
    serving_tables.init_if_missing(wearers, warehouse)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        sync_batch(batch, warehouse, _now(now), summary=False)
        touched = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        serving_tables.refresh(touched, wearers, warehouse)

    writer = landing_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(apply)
    return run_available(writer, checkpoint, processing_time)

