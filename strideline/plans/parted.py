"""Stored tables whose partitions are replaced whole, so that a stop on the way loses nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.session import file_system

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartedTables:
    """Partitioned Parquet tables under ``root``, one folder each.

    New contents of a partition are first written whole to a scratch folder and
    then swapped in with an overwrite of just the partitions they fall in. A
    swap that was stopped halfway is repeated from the scratch folder by
    :meth:`finish_interrupted_swaps`, which every replacement calls first and
    readers may call before they read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace_parts(self, name: str, rows: DataFrame, partition: str, touched: DataFrame | None = None) -> None:
        """Replace the partitions of table ``name`` that ``rows`` fall in, by their last column, ``partition``.

        ``touched`` (a frame of ``partition``) names partitions to replace even
        if no row is left for them.
        """
        self.finish_interrupted_swaps()
        scratch = f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:12]}"
        (touched if touched is not None else rows.limit(0)).select(partition).distinct().write.parquet(f"{scratch}/touched")
        rows.select(*[c for c in rows.columns if c != partition], partition).write.parquet(f"{scratch}/rows")
        self._swap_in(scratch)
        self.mark(f"{scratch}/_SWAPPED")  # a deletion that stops halfway must not look like a swap to finish
        self._remove(scratch)

    def _swap_in(self, scratch: str) -> None:
        """Put the partitions written to ``scratch`` in place of the stored ones."""
        name = scratch.rsplit("/", 1)[1].rsplit("-", 1)[0]
        rows, touched = (self.spark.read.parquet(f"{scratch}/{part}") for part in ("rows", "touched"))
        partition = rows.columns[-1]
        # Each task writes whole partitions; adaptive execution splits one that is too large for a task.
        writer = rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(self.path(name))
        filled = rows.select(F.col(partition).alias("filled")).distinct()
        for (value,) in touched.join(filled, F.col(partition).eqNullSafe(F.col("filled")), "left_anti").collect():
            value = _NULL_PARTITION if value is None else value
            rows.drop(partition).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{partition}={value}")

    def finish_interrupted_swaps(self) -> None:
        """Swap in what an earlier run wrote whole but did not get to swap in; its folders stay, marked as done."""
        fs, folder = self.file_system(f"{self.root}/_scratch")
        if not fs.exists(folder):
            return
        for status in fs.listStatus(folder):
            scratch = status.getPath().toString()
            if self.exists(f"{scratch}/rows/_SUCCESS") and not self.exists(f"{scratch}/_SWAPPED"):
                self._swap_in(scratch)
                self.mark(f"{scratch}/_SWAPPED")

    def file_system(self, path: str) -> tuple:
        """The Hadoop file system of ``path``, and the path as it takes it."""
        return file_system(self.spark, path)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.file_system(path)
        return fs.exists(hadoop_path)

    def mark(self, path: str) -> None:
        fs, hadoop_path = self.file_system(path)
        fs.create(hadoop_path).close()

    def _remove(self, scratch: str) -> None:
        """Delete a scratch folder that this run created."""
        fs, hadoop_path = self.file_system(scratch)
        fs.delete(hadoop_path, True)
