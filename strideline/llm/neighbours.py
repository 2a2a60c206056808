"""Approximate nearest neighbours by cosine: probed lists, scanned by dimension with early abandoning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.frames import materialize
from strideline.llm.vectors import block, parts_of, unpack


_NONZERO = "exists(vector, x -> x != 0)"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the lists that vectors are filed in, and the rotation applied before a scan."""

    centres: np.ndarray
    rotation: np.ndarray

    def nearest(self, vectors: np.ndarray, lists: int) -> np.ndarray:
        """The ``lists`` nearest centres of each vector, nearest first."""
        return np.argsort(-(_unit(vectors) @ self.centres.T), axis=1, kind="stable")[:, :lists]


def fit_index(vectors: DataFrame, sample_rows: int = 20_000, most_lists: int = 1024, rounds: int = 8, seed: int = 3) -> VectorIndex:
    """Cluster a sample of about ``sample_rows`` vectors into as many lists as the square root of all rows, up to ``most_lists``."""
    vectors = vectors.where(_NONZERO)
    total = vectors.count()
    share = min(1.0, sample_rows / max(1, total))
    chosen = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    sample = _unit(np.array([r.vector for r in chosen.select("vector").collect()] or [[1.0]]))
    lists = max(1, min(most_lists, round(total**0.5), len(sample) // 8))
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        owner = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))
    return VectorIndex(centres, rotation)


def scan_list(query: np.ndarray, turned: np.ndarray, k: int, doubt: float, first: int = 64, width: int = 16) -> np.ndarray:
    """Columns of ``turned`` (a row per dimension) that may be among the ``k`` nearest to ``query``.

    All are rotated, so each block of dimensions holds a fair share of a
    squared distance. The first columns set a limit, the kth distance so far;
    after every ``width`` dimensions d of D, the hypothesis that a candidate is
    within the limit is rejected if its partial distance exceeds
    ``limit * d / D * (1 + doubt / sqrt(d)) ** 2``.
    """
    size, count = turned.shape
    start = ((turned[:, :first] - query[:, None]) ** 2).sum(axis=0)
    if count <= first:
        return np.arange(count)
    limit = np.partition(start, k - 1)[k - 1] + 1e-9
    kept = [np.flatnonzero(start <= limit)]
    for begin in range(first, count, 1024):
        alive = np.arange(begin, min(begin + 1024, count))
        partial = np.zeros(len(alive))
        for d in range(0, size, width):
            partial += ((turned[d : d + width].take(alive, axis=1) - query[d : d + width, None]) ** 2).sum(axis=0)
            seen = min(d + width, size)
            share = 1.0 if seen == size else seen / size * (1 + doubt / seen**0.5) ** 2
            near = partial <= limit * share
            alive, partial = alive[near], partial[near]
            if not len(alive):
                break
        kept.append(alive)
        if len(alive):
            start = np.concatenate([start[start <= limit], partial])
            limit = np.partition(start, k - 1)[k - 1] + 1e-9
    return np.concatenate(kept)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    index: VectorIndex,
    probes: float = 0.65,
    doubt: float = 2.1,
    list_rows: int = 4096,
    list_queries: int = 1024,
) -> DataFrame:
    """``query_id, rank`` (from 1)``, id, score`` (cosine) of about the ``k`` nearest vectors of each query.

    ``vectors`` and ``queries`` hold ``id`` and ``vector`` (doubles of one
    length, each id once); vectors of length zero take no part. Every vector is
    filed in the list of its nearest centre. A query probes that share ``probes``
    of the lists (nearest first; little-clustered data needs most of them for a
    recall of 0.9), and more until these hold ``k`` others. Long lists and the
    queries that probe them are split, so a list with a third of all vectors is
    many tasks. Scores are exact; the query's own id is skipped, and equal
    scores go to the smaller id.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.nearest(matrix, 1)[:, 0].astype(np.int32))], ["id", "vector", "list"])

    filed = materialize(vectors.where(_NONZERO).mapInArrow(file, "id long, vector array<double>, list int"))
    sizes = {r.list: r["count"] for r in filed.groupBy("list").count().collect()}  # one row per list
    held = np.array([sizes.get(i, 0) for i in range(len(index.centres))])
    least = max(1, round(probes * np.count_nonzero(held)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                lists = []
                for order in index.nearest(matrix, len(held)):
                    order = order[held[order] > 0]
                    enough = int(np.searchsorted(np.cumsum(held[order]), k + 1)) + 1
                    lists.append(order[: max(least, enough)].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], ["id", "vector", "lists"])

    parts = filed.groupBy("list").agg(parts_of(F.count("*"), list_rows).alias("parts"))
    probed = queries.where(_NONZERO).mapInArrow(probe, "id long, vector array<double>, lists array<int>")
    probed = materialize(probed.select("id", "vector", F.explode("lists").alias("list")).join(parts, "list"))
    groups = probed.groupBy("list").agg(parts_of(F.count("*"), list_queries).alias("groups"))
    rows = filed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    rows = rows.repartition("list", "part").groupBy("list", "part").agg(block("id", "vector").alias("rows"))
    asked = probed.join(groups, "list").withColumn("group", F.pmod(F.xxhash64("id"), F.col("groups")))
    asked = asked.repartition("list", "group").groupBy("list", "group", "parts").agg(block("id", "vector").alias("queries"))
    asked = asked.select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("part"), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                query_ids, wanted = unpack(batch.column(0), i)
                ids, others = unpack(batch.column(1), i)
                unit, wanted = _unit(others), _unit(wanted)
                turned = np.ascontiguousarray((unit @ index.rotation).T)
                for query_id, query, target in zip(query_ids.tolist(), wanted, wanted @ index.rotation):
                    found = scan_list(target, turned, min(k + 1, len(ids)), doubt)
                    found = found[ids[found] != query_id]
                    scores = (unit[found] * query).sum(axis=1)
                    best = np.lexsort((ids[found], -scores))[:k]
                    out.append((np.full(len(best), query_id), ids[found[best]], scores[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    found = asked.join(rows, ["list", "part"]).select("queries", "rows").mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
