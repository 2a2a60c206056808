"""Staging rules: which normalised rows a staging table keeps.

Keyed tables keep the first write of each key: the row with the earliest
``extracted_at``, then the smallest ``fetch_id`` (then list position). That is
an aggregation with ``min_by``, so repeated fetches of a key are reduced
map-side before the shuffle. Logs without a key keep one row per
``(user_id, date, extracted_at)``: a refetch adds a row, a copy does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline import schemas
from strideline.operators import normalize as N


def first_write(rows: DataFrame, key: Sequence, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the least ``order`` tuple, projected to ``columns``."""
    key = list(key)
    names = [c if isinstance(c, str) else None for c in key]
    grouping = [F.col(c) if isinstance(c, str) else c for c in key]
    keep = [c for c in columns if c not in names]
    best = F.min_by(F.struct(*keep), F.struct(*order)).alias("best")
    agg = rows.groupBy(*grouping).agg(best)
    key_cols = [c for c in names if c is not None]
    return agg.select(*key_cols, "best.*").select(*columns)


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


#: Where an activity came from: with these columns, one without an id is told from its like.
TRACE_COLUMNS = ["fetch_id", "position"]


def stage_activities(activities: DataFrame, traced: bool = False) -> DataFrame:
    """Staged activities: the first write of each ``(user_id, activity_id)``.

    Elements with a NULL ``activity_id`` never conflict; each keeps its own row.
    ``traced`` adds ``TRACE_COLUMNS``.
    """
    null_id = F.col("activity_id").isNull()
    key = [
        "user_id",
        "activity_id",
        F.when(null_id, F.col("fetch_id")).alias("_null_fetch"),
        F.when(null_id, F.col("position")).alias("_null_position"),
    ]
    return first_write(activities, key, ["extracted_at", "fetch_id", "position"], [*_columns(schemas.STAGED_ACTIVITIES), *TRACE_COLUMNS * traced])


def _stage_daily(rows: DataFrame, schema) -> DataFrame:
    return first_write(rows, ["user_id", "date"], ["extracted_at", "fetch_id"], _columns(schema))


def stage_heart_rate(heart_rate: DataFrame) -> DataFrame:
    """Staged heart rate: the first write of each ``(user_id, date)``, even if later fetches differ."""
    return _stage_daily(heart_rate, schemas.STAGED_HEART_RATE)


def stage_sleep(sleep: DataFrame) -> DataFrame:
    """Staged sleep: the first write of each ``(user_id, date)``."""
    return _stage_daily(sleep, schemas.STAGED_SLEEP)


def stage_daily_stats(daily_stats: DataFrame) -> DataFrame:
    """Staged daily stats with all fourteen measures: the first write of each ``(user_id, date)``."""
    return _stage_daily(daily_stats, schemas.STAGED_DAILY_STATS)


def _stage_log(rows: DataFrame, schema) -> DataFrame:
    return first_write(rows, ["user_id", "date", "extracted_at"], ["fetch_id"], _columns(schema))


def stage_stress_log(stress: DataFrame) -> DataFrame:
    """Stress log: one row per ``(user_id, date, extracted_at)``, the smallest fetch id's values."""
    return _stage_log(stress, schemas.STAGED_STRESS)


def stage_body_composition_log(body: DataFrame) -> DataFrame:
    """Body-composition log: one row per ``(user_id, date, extracted_at)``, the smallest fetch id's values."""
    return _stage_log(body, schemas.STAGED_BODY_COMPOSITION)


def staged_activities_from(raw: DataFrame, traced: bool = False) -> DataFrame:
    """Staged activities straight from landed fetches.

    Copies of a fetch collapse in the first-write aggregation itself, so the
    landing rows need no separate de-duplication shuffle.
    """
    return stage_activities(N.normalize_activities(raw, dedup=False), traced)


def staged_heart_rate_from(raw: DataFrame) -> DataFrame:
    """Staged heart rate straight from landed fetches."""
    return stage_heart_rate(N.normalize_heart_rate(raw, dedup=False))


def staged_sleep_from(raw: DataFrame) -> DataFrame:
    """Staged sleep straight from landed fetches."""
    return stage_sleep(N.normalize_sleep(raw, dedup=False))


def staged_daily_stats_from(raw: DataFrame) -> DataFrame:
    """Staged daily stats straight from landed fetches."""
    return stage_daily_stats(N.normalize_daily_stats(raw, dedup=False))


def staged_stress_log_from(raw: DataFrame) -> DataFrame:
    """Stress log straight from landed fetches."""
    return stage_stress_log(N.normalize_stress(raw, dedup=False))


def staged_body_composition_log_from(raw: DataFrame) -> DataFrame:
    """Body-composition log straight from landed fetches."""
    return stage_body_composition_log(N.normalize_body_composition(raw, dedup=False))
