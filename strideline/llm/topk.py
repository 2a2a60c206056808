"""Exact top-k search by inner product, with thresholds found from global score histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.frames import materialize
from strideline.llm.vectors import block, unpack

#: Each round of histograms settles so many bits of every threshold.
BITS = 11

#: Scores that a task computes at a time, so that its memory doesn't grow with the blocks.
_SCORES_AT_ONCE = 2**21


def _scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, a row per query; the query's own row scores below everything."""
    limit = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if limit < 2**53:  # doubles hold every partial sum exactly
        scores = (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return scores


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """The kth largest of each row, or the smallest of shorter rows."""
    k = min(k, scores.shape[1])
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192, block_queries: int = 8192) -> DataFrame:
    """``query_id, rank`` (from 1)``, id, score`` of the ``k`` highest inner products of each query.

    ``vectors`` and ``queries`` hold ``id`` and ``vector`` (longs, all of one
    length, each id once). A query skips the row of its own id; equal scores go
    to the smaller id; with fewer rows than ``k``, all are returned. Scores must
    fit in a long.

    Every block of queries meets every block of rows in matrix products of a few
    queries each. Tasks read both kinds of block where they are stored, so no
    round copies ``vectors``, and no queries pass through the driver. Each round
    sums score histograms over all blocks and narrows the interval that holds a
    query's kth score to one bin, until it is one value; the last round returns
    what reaches it. A block counts only the bins from its own kth score
    up, since the global one cannot lie below, and returns at most ``k`` ties.
    """
    counts = [vectors.count(), queries.count()]
    row_parts, query_parts = (max(1, -(-n // size)) for n, size in zip(counts, (block_rows, block_queries)))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    norm = lambda df: df.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))).first()[0]
    bound = (norm(vectors) or 0.0) * (norm(queries) or 0.0)
    width = min(62, max(1, int(np.ceil(np.log2(bound + 2))))) + 1  # all scores lie in [-2 ** (width - 1), 2 ** (width - 1))

    rows = materialize(vectors.groupBy(part(row_parts).alias("row_part")).agg(block("id", "vector").alias("rows")))
    state = materialize(queries.select("id", "vector", F.lit(-(2 ** (width - 1))).cast("long").alias("low"), F.lit(k).alias("need")))

    def scan(state: DataFrame, schema: str, read: Callable) -> DataFrame:
        asked = materialize(state.groupBy(part(query_parts).alias("query_part")).agg(block("id", "vector", "low", "need").alias("queries")))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    query_ids, matrix, low, need = unpack(batch.column(0), i)
                    ids, others = unpack(batch.column(1), i)
                    step = max(1, _SCORES_AT_ONCE // len(ids))
                    for start in range(0, len(query_ids), step):
                        some = slice(start, start + step)
                        found = read(query_ids[some], low[some], need[some], ids, _scores(query_ids[some], matrix[some], ids, others))
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], [c.split()[0] for c in schema.split(", ")])

        # A broadcast would gather the blocks of one side on the driver.
        return rows.crossJoin(asked.hint("shuffle_replicate_nl")).select("queries", "rows").mapInArrow(run, schema)

    while width:
        shift = max(0, width - BITS)

        def histogram(query_ids, low, need, ids, scores, width=width, shift=shift):
            inside = (scores >= low[:, None]) & ((scores - low[:, None]) >> width == 0)
            bins = np.where(inside, (scores - low[:, None]) >> shift, -1)
            query, column = np.nonzero((bins >= _largest(bins, k)[:, None]) & inside)
            pairs, count = np.unique(np.stack([query, bins[query, column]]), axis=1, return_counts=True)
            return query_ids[pairs[0]], pairs[1], count

        bins = scan(state, "id long, bin long, rows long", histogram).groupBy("id", "bin").agg(F.sum("rows").alias("rows"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        bins = bins.withColumn("reached", F.sum("rows").over(down)).withColumnRenamed("id", "of_id")
        holds = state.join(bins, (F.col("id") == F.col("of_id")) & (F.col("reached") >= F.col("need")) & (F.col("reached") - F.col("rows") < F.col("need")), "left")
        low = F.col("low") + F.coalesce(F.col("bin"), F.lit(0)) * F.lit(2**shift)
        need = F.col("need") - F.coalesce(F.col("reached") - F.col("rows"), F.lit(0))
        state = materialize(holds.select("id", "vector", low.alias("low"), need.cast("int").alias("need")))
        width = shift

    def winners(query_ids, low, need, ids, scores):
        order = np.argsort(ids, kind="stable")
        scores, ids = scores[:, order], ids[order]
        ties = scores == low[:, None]
        own = scores == np.iinfo(np.int64).min
        query, column = np.nonzero(((scores > low[:, None]) | (ties & (np.cumsum(ties, axis=1) <= k))) & ~own)
        return query_ids[query], ids[column], scores[query, column]

    found = scan(state, "query_id long, id long, score long", winners)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
