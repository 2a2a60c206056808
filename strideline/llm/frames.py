"""Helpers shared by the corpus operators: columns by role, lineage cuts and distributed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.session import run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it from there.

    Later uses neither compute it again nor depend on the executors that did,
    and joins choose their strategy by its real size.
    """
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(df: DataFrame, **columns: Column) -> DataFrame:
    """The named columns beside ``row``, a struct of the whole input row.

    Operators that hand rows through work on this form, so no column of the
    input can clash with one of theirs; ``select("row.*")`` gives the row back.
    """
    return df.select(*[c.alias(name) for name, c in columns.items()], F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def running_total(df: DataFrame, group: list[str], part: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group before this one.

    Rows are ordered by ``part`` (an integer column) and then by ``order``. A
    group may hold most of all rows: only rows that share a part are sorted
    together, and the parts before them enter as one summed row each.
    """
    parts = df.groupBy(*group, part).agg(F.sum(value).alias("part_total"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_total").over(before), F.lit(0))).drop("part_total")
    keys = [*group, part]
    parts = parts.select(*[F.col(k).alias(f"{k}_of_part") for k in keys], "part_start")
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"{key}_of_part"))
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(parts, condition, "left")
        .withColumn(name, F.col("part_start") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .drop("part_start", *[f"{k}_of_part" for k in keys])
    )


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the place of each row from 0 in the given order.

    Rows are ranged over tasks and sorted in each; only one count for every
    task is summed over all. ``df`` is read twice, first for the ranges.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("mark", F.monotonically_increasing_id())
    rows = materialize(rows)  # the marks are kept as written
    part = F.shiftright("mark", 33)
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("part_start"))
    within = F.col("mark").bitwiseAND(2**33 - 1)
    return rows.join(starts, part == F.col("part")).withColumn(name, F.col("part_start") + within).drop("part", "part_start", "mark")
