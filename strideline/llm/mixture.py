"""Mix sources to target weights, in equal blocks dealt by Sainte-Laguë apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.frames import carried, materialize, numbered, running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``, at most ``most`` times ``source_size`` each.

    What a full source cannot take goes to the others by weight. With the
    sources sorted by how soon they fill, the level that the open ones reach is
    the largest of the levels seen when all sources before one are full.
    ``sources`` holds one row per source.
    """
    everything = Window.partitionBy()
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", open_words / open_weight)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .drop("cap", "level")
    )


def shard_quotas(sources: DataFrame, block: int, shards: int) -> DataFrame:
    """``source, quotas``: how many blocks of ``block`` words each source gives to each of ``shards`` shards.

    A source has as many blocks as its ``target`` needs, the last maybe in part.
    They are dealt one seat at a time by Sainte-Laguë: the next seat goes to the
    source with the highest quotient ``target / (2 * seats held + 1)``, equal
    quotients by source. The seats in this order are cut into shards of equal
    numbers, so every shard shows the targets' mixture in whole blocks.
    """
    held = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("target") / block) - 1)).alias("held")
    seats = sources.where("target > 0").select("source", "target", held)
    seats = numbered(seats.select("source", ((2 * F.col("held") + 1) / F.col("target")).alias("turn"), "held"), ["turn", "source", "held"], "seat")
    seats = materialize(seats)
    dealt = seats.groupBy("source", F.expr(f"seat * {shards} div {max(1, seats.count())}").alias("shard")).agg(F.count("*").alias("blocks"))
    by_shard = F.map_from_entries(F.collect_list(F.struct("shard", "blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    quotas = dealt.groupBy("source").agg(by_shard.alias("blocks"))
    return quotas.select("source", F.transform(every, lambda s: F.coalesce(F.element_at("blocks", s), F.lit(0))).alias("quotas"))


def _taken(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...], share: float, most: float, shards: int, blocks: int, parts: int, seed: int
) -> tuple[DataFrame, int]:
    """Per document its size, where it starts among its source's words, and what is taken; and the words in a block."""
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("text_hash"))
        .withColumn("place", place)
        .withColumn("part", F.pmod(F.shiftright("place", 20), F.lit(parts)).cast("int"))
    )
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")), ["source"], "rank")  # NULL first
    named = F.count("source").over(Window.partitionBy())
    rank = F.when(F.col("source").isNull(), named).otherwise(F.col("rank") - (F.count("*").over(Window.partitionBy()) - named))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))).drop("rank")
    sources = materialize(capped_targets(sources, share, most))

    total = sources.agg(F.sum("target")).first()[0] or 0
    block = max(1, int(total / blocks))
    quotas = shard_quotas(sources, block, shards).withColumnRenamed("source", "quota_source")
    sources = sources.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")), "left").withColumnRenamed("source", "of_source")
    words = F.least(F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q) * block, F.round("target"), F.floor(F.col("source_size") * F.lit(float(most))))
    sources = materialize(sources.select("of_source", "source_size", "target", "quotas", F.coalesce(words, F.lit(0)).cast("long").alias("source_words")))

    placed = running_total(sized, ["source"], "part", [F.col("place"), F.col("doc_id"), F.col("text_hash")], F.col("size"), "start")
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
    rounds = F.coalesce(F.floor(F.col("source_words") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("source_words") - rounds * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.withColumn("taken", (rounds * F.col("size") + cut).cast("long")).drop("of_source", "place", "part"), block


def mix_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    blocks: int = 50_000,
    parts: int = 256,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mixture takes.

    Sources in code-point order (NULL last) get the repeating ``weights``; the
    mixture holds ``share`` times all words and no source more than ``most``
    times its own. It is cut into about ``blocks`` blocks of equal size, which
    are dealt to sources and shards by highest quotients (see ``shard_quotas``).
    A source's documents stand in a seeded order; its blocks are taken from the
    front, starting again where the source ends. Its last block is cut at the
    target, and only the document at that cut is taken in part. Returns
    ``doc_id, source, size, source_size, target, taken``.

    NULL and empty texts have size 0 and take 0. Rows that repeat count as
    documents of their own. An empty table gives an empty result.
    """
    taken, _ = _taken(docs, id_col, text_col, source_col, weights, share, most, shards, blocks, parts, seed)
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    blocks: int = 50_000,
    parts: int = 256,
    seed: int = 17,
    shard_col: str | None = None,
) -> DataFrame:
    """The mixture itself: ``docs`` with each document as often as ``mix_sizes`` takes it, the last time cut if in part.

    ``shard_col`` adds the shard of each copy, that of the block in which it
    begins. Documents of which nothing is taken are absent. Different texts of
    one id are different documents; rows that repeat both are taken alike.
    """
    sizes, block = _taken(docs, id_col, text_col, source_col, weights, share, most, shards, blocks, parts, seed)
    chosen = F.max(F.struct("taken", "size", "start", "source_size", "quotas")).alias("chosen")
    sizes = sizes.where("taken > 0").groupBy(F.struct("doc_id", "text_hash").alias("sized_key")).agg(chosen).select("sized_key", "chosen.*")
    rows = carried(docs, key=F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))).join(sizes, F.col("key") == F.col("sized_key"))
    body = F.col("row")[text_col]
    extra = (F.col("taken") % F.col("size")).cast("int")
    front = F.array_join(F.slice(F.regexp_extract_all(body, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)), F.lit(1), extra), "")
    copies = F.array_repeat(body, F.floor(F.col("taken") / F.col("size")).cast("int"))
    copies = F.when(extra > 0, F.concat(copies, F.array(front))).otherwise(copies)
    if not shard_col:
        rows = rows.select("row", F.explode(copies).alias("copy"))
        return rows.select(*[F.col("copy").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
    rows = rows.select("row", "start", "source_size", "quotas", F.posexplode(copies).alias("lap", "copy"))
    at = F.floor((F.col("start") + F.col("lap") * F.col("source_size")) / block)
    before = lambda s: F.aggregate(F.slice("quotas", 1, s + 1), F.lit(0).cast("long"), lambda n, q: n + q)
    shard = F.size(F.filter(F.transform("quotas", lambda q, s: before(s)), lambda end: end <= at))
    return rows.select(*[F.col("copy").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], shard.alias(shard_col))
