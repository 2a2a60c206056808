"""Where a job finds its input tables: one Parquet file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideline.sources.landing import read_account_fetches, read_raw_fetches, read_sync_settings, read_wearers
from strideline.sources.stored import read_stored_metrics


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_fetches(spark, table_path(root, "raw_fetches"))


def account_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_account_fetches(spark, table_path(root, "account_fetches"))


def wearers(spark: SparkSession, root: str) -> DataFrame:
    return read_wearers(spark, table_path(root, "wearers"))


def sync_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_sync_settings(spark, table_path(root, "sync_settings"))


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_stored_metrics(spark, table_path(root, "daily_metrics_store"))
