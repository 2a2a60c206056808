"""Remove passages that repeat an earlier document, by aligning pairs of documents line by line."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.frames import carried, materialize


def rising_chain(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    chain = []
    i = piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = below[i]
    return chain[::-1]


def line_runs(lines: np.ndarray, chars: np.ndarray, least_chars: int) -> list[tuple[int, int, int]]:
    """``start, end, hash`` of the shortest runs of ``least_chars`` characters that begin or end at each line.

    Every block of lines with that many characters is covered by such runs within it.
    """
    digest = xxhash.xxh64_intdigest
    reach = np.append(0, np.cumsum(chars, dtype=np.int64))
    ends = np.searchsorted(reach, reach[:-1] + least_chars)
    starts = np.searchsorted(reach, reach[1:] - least_chars, side="right") - 1
    spans = {(a, b) for a, b in enumerate(ends.tolist()) if b <= len(lines)} | {(a, b + 1) for b, a in enumerate(starts.tolist()) if a >= 0}
    return [(a, b, digest(lines[a:b].tobytes())) for a, b in spans]


def common_lines(earlier: np.ndarray, earlier_chars: np.ndarray, later: np.ndarray, chars: np.ndarray, least_chars: int) -> list[int]:
    """Positions in ``later`` of all blocks of at least ``least_chars`` characters that ``earlier`` holds too.

    ``earlier`` and ``later`` are line hashes, with the lengths of the lines.
    Patience diff: lines that occur once in each document and keep their order
    are anchors, and each grows over equal neighbours to a block. What stays is
    aligned again, so moved passages are found too. Lines that repeat are no
    anchors; if any are left, the runs that both documents hold are aligned.
    """
    before, after = earlier.tolist(), later.tolist()
    places = {line: i for i, line in enumerate(before)}
    once = Counter(before)
    shared = {i for i, line in enumerate(after) if line in places}
    open_lines = set(shared)
    found: set[int] = set()

    def settle(i: int) -> None:
        """Take the block around later line i out of the open lines."""
        start, j = i, places[after[i]]
        end, k = i, j
        while start > 0 and j > 0 and start - 1 in open_lines and after[start - 1] == before[j - 1]:
            start, j = start - 1, j - 1
        while end + 1 < len(after) and k + 1 < len(before) and end + 1 in open_lines and after[end + 1] == before[k + 1]:
            end, k = end + 1, k + 1
        open_lines.difference_update(range(start, end + 1))
        if chars[start : end + 1].sum() >= least_chars:
            found.update(range(start, end + 1))

    while open_lines:
        left = Counter(after[i] for i in open_lines)
        anchors = sorted(i for i in open_lines if left[after[i]] == 1 and once[after[i]] == 1)
        if not anchors:
            break
        for k in rising_chain([places[after[i]] for i in anchors]):
            if anchors[k] in open_lines:
                settle(anchors[k])
    if shared - found:
        held = {run for *_, run in line_runs(earlier, earlier_chars, least_chars)}
        for start, end, run in line_runs(later, chars, least_chars):
            if run in held:
                found.update(range(start, end))
    return sorted(found)


def _line_table(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Per document the hashes and lengths of its lines, and the hashes of its runs of ``least_chars`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            hashes, chars, runs = [], [], []
            for text in batch.column(1):
                lines = (text.as_py() or "").split("\n")
                own = np.array([digest(line.encode("utf-8", "surrogatepass")) for line in lines], dtype=np.uint64).view(np.int64)
                sizes = np.array([len(line) for line in lines], dtype=np.int32)
                hashes.append(own)
                chars.append(sizes)
                runs.append(np.array([run for *_, run in line_runs(own, sizes, least_chars)], dtype=np.uint64).view(np.int64))
            types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip((hashes, chars, runs), types)]], ["id", "lines", "chars", "runs"])

    fields = [("id", docs.schema[id_col].dataType), ("lines", T.ArrayType(T.LongType())), ("chars", T.ArrayType(T.IntegerType())), ("runs", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField(*f) for f in fields])
    return docs.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(run, schema)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 60, partners: int = 250) -> DataFrame:
    """``id`` and ``positions`` of the lines that repeat an earlier document (one of a smaller id).

    A common block of ``least_chars`` characters holds a run of lines just that
    long, and such runs are rare. Each document is paired with the first holder
    of each of its runs, so every repeated block is seen by one pair at least
    while n holders make n pairs, not n squared. The first holder's lines are
    sent once for every ``partners`` documents it is aligned with.
    """
    lines = materialize(_line_table(docs, id_col, text_col, least_chars))
    runs = lines.select("id", F.explode(F.array_distinct("runs")).alias("run"))
    first = runs.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    first = materialize(first)  # so the join has a shuffle of its own, in which a very common run can be split
    pairs = materialize(runs.join(first, "run").where("first_id < id").select("first_id", "id").distinct())

    # Few documents have so many partners; apart from them nothing is joined by the first holder alone.
    crowded = pairs.groupBy(F.col("first_id").alias("of_first")).agg(F.ceil(F.count("*") / F.lit(partners)).cast("int").alias("groups"))
    crowded = materialize(crowded.where("groups > 1"))
    in_groups = lambda df: df.join(crowded, F.col("first_id") == F.col("of_first"), "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    earlier = in_groups(pairs.select("first_id").distinct()).join(lines.withColumnRenamed("id", "line_id"), F.col("first_id") == F.col("line_id"))
    earlier = earlier.select("first_id", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.lit(None).cast(lines.schema["id"].dataType).alias("id"), "lines", "chars")
    later = in_groups(pairs).join(lines, "id")
    later = later.select("first_id", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int").alias("part"), "id", "lines", "chars")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = held_chars = np.zeros(0, dtype=np.int64)
        for batch in batches:
            rows, found = [], []
            for i, (own, chars) in enumerate(zip(batch.column(3), batch.column(4))):
                own, chars = own.values.to_numpy(), chars.values.to_numpy()
                if not batch.column(2)[i].is_valid:
                    held, held_chars = own, chars
                elif positions := common_lines(held, held_chars, own, chars, least_chars):
                    rows.append(i)
                    found.append(positions)
            yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(rows, pa.int64())), pa.array(found, pa.list_(pa.int32()))], ["id", "positions"])

    together = earlier.union(later).repartition("first_id", "part").sortWithinPartitions("first_id", "part", F.col("id").asc_nulls_first())
    schema = T.StructType([lines.schema["id"], T.StructField("positions", T.ArrayType(T.IntegerType()))])
    return together.mapInArrow(align, schema).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 60, removed_col: str | None = None, drop_emptied: bool = False) -> DataFrame:
    """``docs`` without the passages that repeat an earlier document.

    A passage is a block of whole lines with at least ``least_chars``
    characters; shorter common lines stay. The document of the smallest id keeps
    it. A text of which nothing is left becomes empty, or goes with
    ``drop_emptied``. ``removed_col`` adds the number of lines removed. NULL texts
    and rows without an id are unchanged. Rows that repeat id and text are
    treated alike; different texts of one id are different documents, ordered by
    a hash of the text.
    """
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")))
    drops = materialize(repeated_lines(docs.select(key.alias("key"), text_col), "key", text_col, least_chars)).withColumnRenamed("id", "of_id").hint("merge")
    rows = carried(docs, key=key).join(drops, F.col("key") == F.col("of_id"), "left")
    body = F.col("row")[text_col]
    lines = F.split(body, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("positions"))
    left = F.when(F.col("positions").isNull(), body).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    if drop_emptied:
        rows = rows.where(F.col("positions").isNull() | left.rlike(r"\S"))
    removed = [F.coalesce(F.size("positions"), F.lit(0)).alias(removed_col)] if removed_col else []
    return rows.select(*[left.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], *removed)
