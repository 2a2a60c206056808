"""Stored tables that may not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strideline import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a stored Parquet table with ``schema``; a table not yet written reads as empty and typed."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_stored_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily metrics table with its declared columns and types."""
    return read_table(spark, path, schemas.DAILY_METRICS).select(*schemas.METRIC_COLUMNS)
