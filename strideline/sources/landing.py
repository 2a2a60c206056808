"""The landing tables: raw per-day fetches and account-level fetches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline import schemas
from strideline.functions.json import accept_repeated_keys, is_valid_json


def read_raw_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Landed per-day fetches with the declared landing schema."""
    accept_repeated_keys(spark)
    return spark.read.schema(schemas.RAW_FETCHES).parquet(path)


def read_account_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Landed account-level fetches (profile, settings, devices)."""
    accept_repeated_keys(spark)
    return spark.read.schema(schemas.ACCOUNT_FETCHES).parquet(path)


def read_wearers(spark: SparkSession, path: str) -> DataFrame:
    """The user roster."""
    return spark.read.schema(schemas.WEARERS).parquet(path)


def read_sync_settings(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-user sync preferences."""
    return spark.read.schema(schemas.SYNC_SETTINGS).parquet(path)


def distinct_fetches(raw: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: a fetch that landed twice is an identical copy."""
    return raw.dropDuplicates(["fetch_id"])


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def select_payloads(raw: DataFrame, kinds: Sequence[str], start, end) -> DataFrame:
    """Distinct fetches of ``kinds`` whose requested date lies in ``[start, end]``, with a JSON validity flag.

    ``kinds`` match exactly; an empty list or ``start > end`` selects nothing.
    Both filters are simple column predicates, so they reach the Parquet scan.
    """
    start, end = _as_date(start), _as_date(end)
    kinds = list(kinds)
    if not kinds or start > end:
        return raw.limit(0).withColumn("parsed_ok", F.lit(False))
    chosen = raw.where(F.col("kind").isin(kinds) & F.col("date").between(F.lit(start), F.lit(end)))
    return distinct_fetches(chosen).withColumn("parsed_ok", is_valid_json(F.col("payload")))


def read_payloads(spark: SparkSession, path: str, kinds: Sequence[str], start, end) -> DataFrame:
    """Load landed payloads of chosen kinds and an inclusive requested-date range."""
    return select_payloads(read_raw_fetches(spark, path), kinds, start, end)
