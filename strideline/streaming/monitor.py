"""Streaming data-quality monitor: running counts of fetches per requested day, kind and outcome."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.operators.outcomes import payload_outcomes
from strideline.operators.quality import outcome_counts_by_day
from strideline.sources.stored import path_exists
from strideline.streaming.landing import landing_stream, run_available

SEEN = "fetch_outcomes"
PERIOD = "period"
COUNTS = "outcome_counts"


class OutcomeMonitor:
    """One row per fetch seen so far, and the counts derived from them, under ``root``.

    Counts are exact: a micro-batch records the outcomes of fetches not seen
    before, then recounts only the requested months the micro-batch holds
    (both tables are partitioned by month of the requested day). A
    fetch that lands twice, or a replayed micro-batch, is recorded once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _seen(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path(SEEN)) if path_exists(self.spark, self.path(SEEN)) else None

    def apply(self, batch: DataFrame) -> None:
        outcomes = (
            payload_outcomes(batch)
            .select("fetch_id", "user_id", "date", "kind", "outcome")
            .withColumn(PERIOD, F.trunc("date", "MM"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            months = [r[0] for r in outcomes.select(PERIOD).distinct().collect()]
            if not months:
                return
            seen = self._seen()
            new = outcomes
            if seen is not None:
                new = outcomes.join(seen.where(F.col(PERIOD).isin(months)).select("fetch_id"), "fetch_id", "left_anti")
            new.hint("rebalance", PERIOD).write.mode("append").partitionBy(PERIOD).parquet(self.path(SEEN))
            # Recount every month the micro-batch holds, also when all its fetches
            # were seen before, so a replay after a failed recount repairs it.
            recorded = self.spark.read.parquet(self.path(SEEN)).where(F.col(PERIOD).isin(months))
            counts = outcome_counts_by_day(recorded).withColumn(PERIOD, F.trunc("date", "MM"))
            (
                counts.hint("rebalance", PERIOD)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PERIOD)
                .parquet(self.path(COUNTS))
            )
        finally:
            outcomes.unpersist()

    def counts(self) -> DataFrame:
        cols = ["date", "kind", "outcome", "fetches", "users"]
        return self.spark.read.parquet(self.path(COUNTS)).select(*cols)


def stream_outcome_counts(spark: SparkSession, landing_dir: str, monitor: OutcomeMonitor, checkpoint: str, files_per_trigger=None,
                          processing_time=None):
    """Keep the monitor current as landed fetches arrive."""

    def apply(batch: DataFrame, _batch_id: int) -> None:
        monitor.apply(batch)

    writer = landing_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(apply)
    return run_available(writer, checkpoint, processing_time)
