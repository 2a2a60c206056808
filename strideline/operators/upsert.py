"""Upsert of freshly computed daily metrics into stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.schemas import METRIC_COLUMNS, UPSERT_REPLACED


def upsert_daily_metrics(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new days; on an existing day replace seven columns, even with NULL, and keep the rest.

    The update side carries a match marker, so a NULL in the update is taken
    as a value rather than as a missing row.
    """
    t = target.select(*METRIC_COLUMNS).alias("t")
    u = updates.select(*METRIC_COLUMNS, F.lit(True).alias("_matched")).alias("u")
    joined = t.join(u, (F.col("t.user_id") == F.col("u.user_id")) & (F.col("t.date") == F.col("u.date")), "full_outer")
    from_update = F.coalesce(F.col("u._matched"), F.lit(False))
    cols = []
    for c in METRIC_COLUMNS:
        if c in ("user_id", "date"):
            cols.append(F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in UPSERT_REPLACED:
            cols.append(F.when(from_update, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t.user_id").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
    return joined.select(*cols)
