"""Deal documents into shards of one size that all show the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.frames import materialize, running_total


def interleave(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", parts: int = 1024, seed: int = 29) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Rows are shuffled by a seeded hash within their source; row r of n, from 0,
    gets the fractional rank (r + offset) / n, and the rows sorted by it are cut
    into shards whose row counts differ by at most one. Each stretch of the
    sorted rows holds every source in proportion, so each shard does. The offset
    is a seeded hash of the source from 0 to 1: it spreads the rows of sources
    that have less than one for each shard.

    ``docs`` should be narrow: its rows are shuffled four times. NULL sources
    form a source, NULL ids are ordinary ids, and rows that repeat are dealt
    one by one. Columns of ``docs`` named ``shard`` or ``slot`` give way to the
    new ones. An empty table gives an empty result.
    """
    own = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    own = own.withColumn("place", F.xxhash64("id", F.lit(seed))).withColumn("part", F.pmod("place", F.lit(parts)).cast("int"))
    own = running_total(own, ["source"], "part", [F.col("place"), F.col("id"), F.xxhash64("row")], F.lit(1), "rank")
    counts = own.groupBy("source").agg(F.count("*").alias("source_rows")).withColumnRenamed("source", "of_source")
    own = own.join(counts, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**20)) / 2**20
    own = own.withColumn("fraction", (F.col("rank") + offset) / F.col("source_rows"))
    own = materialize(own.select("row", "id", "source", "place", "fraction", F.floor(F.col("fraction") * parts).cast("int").alias("stretch")))
    order = [F.col("fraction"), F.xxhash64("source", F.lit(seed)), F.col("place"), F.col("id"), F.xxhash64("row")]
    own = running_total(own, [], "stretch", order, F.lit(1), "position")
    total = own.count()
    own = own.withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return own.select(*kept, F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))
