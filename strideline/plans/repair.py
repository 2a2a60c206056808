"""Repair of staged days from later fetches, and of the scores that depend on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.operators import normalize as N
from strideline.operators.repair import fill_days, filled_values, late_measures
from strideline.plans.sync import rescore
from strideline.plans.warehouse import Warehouse

#: Staged table -> its name in the report, how fetches become its rows, and its payload kind.
REPAIRED = {
    "staged_heart_rate": ("stage_heart_rate", N.normalize_heart_rate, N.HEART_RATE),
    "staged_sleep": ("stage_sleep", N.normalize_sleep, N.SLEEP),
    "staged_daily_stats": ("stage_daily_stats", N.normalize_daily_stats, N.DAILY_STATS),
}


def repair_staged_days(warehouse: Warehouse, raw: DataFrame, now, out: str) -> DataFrame:
    """Fill what staged days lack from all their fetches in ``raw``, and rescore days whose resting rate was filled.

    Returns one row per value filled; the values are written to the folder
    ``out`` first. Scores are upserted before the staged tables are rewritten,
    heart rate last: a run that stops on the way leaves the gaps that the next
    one needs to find the same days again.
    """
    warehouse.finish_interrupted_swaps()
    found = {}
    for name, (_, normalized, kind) in REPAIRED.items():
        late_measures(warehouse.read(name), normalized(raw, dedup=False), kind.columns).write.parquet(f"{out}/{name}")
        found[name] = warehouse.spark.read.parquet(f"{out}/{name}")
    rates = found["staged_heart_rate"]
    touched = rates.where("resting_heart_rate IS NOT NULL").select("user_id", "date")
    heart_rate = fill_days(warehouse.read_touched("staged_heart_rate", touched), rates)
    warehouse.upsert_metrics(rescore(heart_rate, warehouse.read_touched("staged_activities", touched), touched, now))
    for name in reversed(REPAIRED):
        warehouse.merge_days(name, found[name], fill_days)
    filled = [filled_values(found[name]).select(F.lit(table).alias("table_name"), "*") for name, (table, *_) in REPAIRED.items()]
    return reduce(DataFrame.unionByName, filled)
