"""Running maxima over long histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_max(df: DataFrame, group: str, part: str, order: str, value: Column, name: str, current: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the same ``group`` up to this row, itself included only with ``current``.

    Rows are ordered by ``part`` and then by ``order``. Only rows that share a
    group and a part are sorted together; earlier parts enter as one maximum
    each, so a group that holds much of the table is still spread over tasks.
    """
    parts = df.groupBy(F.col(group).alias("of_group"), F.col(part).alias("of_part")).agg(F.max(value).alias("part_max"))
    before = Window.partitionBy("of_group").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of_group", "of_part", F.max("part_max").over(before).alias("earlier_max"))
    within = Window.partitionBy(group, part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow if current else -1)
    joined = df.join(parts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col(part) == F.col("of_part")))
    return joined.withColumn(name, F.greatest("earlier_max", F.max(value).over(within))).drop("of_group", "of_part", "earlier_max")
