"""Measures that a day's first fetch lacked and a later one delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = ["user_id", "date"]


def _present(column: str) -> Column:
    """True for a measured value; a resting rate of 0 is none."""
    known = F.col(column).isNotNull()
    return known & (F.col(column) != 0) if column == "resting_heart_rate" else known


def late_measures(staged: DataFrame, rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each staged day that lacks ``measures``, the first value that any of its fetches (``rows``) delivered.

    Measures that the staged day has, or that no fetch delivers, are NULL. Days
    with nothing to fill have no row.
    """
    order = F.struct("extracted_at", "fetch_id")
    first = [F.min_by(F.col(c), F.when(_present(c), order)).alias(f"first_{c}") for c in measures]
    lacking = staged.select(*_DAY, *[(~_present(c)).alias(f"lacks_{c}") for c in measures])
    lacking = lacking.where(" OR ".join(f"lacks_{c}" for c in measures))
    joined = lacking.join(rows.groupBy(*_DAY).agg(*first), _DAY)
    found = joined.select(*_DAY, *[F.when(F.col(f"lacks_{c}"), F.col(f"first_{c}")).alias(c) for c in measures])
    return found.where(F.coalesce(*[F.col(c).cast("double") for c in measures]).isNotNull())


def fill_days(staged: DataFrame, found: DataFrame) -> DataFrame:
    """``staged`` with the values of :func:`late_measures` filled in."""
    measures = [c for c in found.columns if c not in _DAY]
    renamed = found.select(*_DAY, *[F.col(c).alias(f"found_{c}") for c in measures])
    filled = {c: F.coalesce(f"found_{c}", c) for c in measures}
    return staged.join(renamed, _DAY, "left").withColumns(filled).select(*staged.columns)


def filled_values(found: DataFrame) -> DataFrame:
    """One row per value filled: ``user_id, date, column_name, value``."""
    measures = [c for c in found.columns if c not in _DAY]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in measures])
    return found.select(*_DAY, F.explode(values).alias("of")).select(*_DAY, "of.*").where("value IS NOT NULL")
