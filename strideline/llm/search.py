"""Ranked lexical search: impact lists of each block of documents, read with the Best Position Algorithm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.frames import materialize
from strideline.llm.words import HashFilter, in_portions, words_of

LAST = np.iinfo(np.int64).max  # stands for a NULL id


def _terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query_id, term`` of the words of each query, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                own = sorted(set(words_of(text.as_py())))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i] * len(own), pa.int64())), pa.array(own, pa.binary())], ["query_id", "term"])

    schema = T.StructType([T.StructField("query_id", queries.schema[id_col].dataType), T.StructField("term", T.BinaryType())])
    return queries.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema).distinct()


def _hash(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term)


def _statistics(docs: DataFrame, text_col: str, wanted: HashFilter, held_terms: int = 200_000) -> DataFrame:
    """``term, docs, words``: how many documents hold each wanted term; at NULL, how many have any word, and all their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted(docs: int = 0, words: int = 0) -> pa.RecordBatch:
            terms = list(held)
            keep = np.flatnonzero(wanted.may_hold(np.fromiter(map(_hash, terms), dtype=np.uint64, count=len(terms)))).tolist()
            columns = [[None, *(terms[i] for i in keep)], [docs, *(held[terms[i]] for i in keep)], [words, *repeat(0, len(keep))]]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]], ["term", "docs", "words"])

        n_docs = n_words = 0
        for batch in batches:
            for text in batch.column(0):
                own = words_of(text.as_py())
                n_docs += bool(own)
                n_words += len(own)
                held.update(set(own))
                if len(held) >= held_terms:
                    yield counted()
        yield counted(n_docs, n_words)

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "term binary, docs long, words long")
    return rows.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


class ImpactLists:
    """For each term the documents of a block that hold it, by falling impact, with direct access by document.

    A document's impact for a term is ``1000000000 * tf div (1000 * tf + 8 * m)``
    with ``m = 10 + 90 * words * n_docs div n_words``: it grows with the term's
    occurrences ``tf`` and falls with the document's length.
    """

    def __init__(self, texts: list[bytes | None], numbers: dict[bytes, int], n_docs: int, n_words: int):
        self.docs = len(texts)
        keys, lengths = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = words_of(text)
            lengths[i] = len(own)
            terms = np.fromiter(map(numbers.get, own, repeat(-1)), dtype=np.int64, count=len(own))
            keys.append(terms[terms >= 0] * self.docs + i)
        #: term * docs + document of every posting, rising.
        self.keys, tf = np.unique(np.concatenate(keys), return_counts=True)
        term, doc = np.divmod(self.keys, self.docs)
        length = 10 + 90 * lengths * n_docs // max(1, n_words)
        self.impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
        order = np.lexsort((-self.impact, term))
        #: Where a posting stands in the lists, which lie one after another from ``first`` on.
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.first = np.searchsorted(term, np.arange(len(numbers) + 1))
        self.listed_doc, self.listed_impact = doc[order], self.impact[order]

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best among this block and those ``known``, equal scores by rising id.

        Reads all lists from the top, a few positions at a time, and looks every
        new document up in all lists, which gives its score and its positions
        there. A list's best position is the last before which all are seen; no
        unseen document can score more than the impacts at the best positions
        together. Once that is strictly below the kth score, none of them counts,
        not even by a tie.
        """
        here = (self.first[terms + 1] > self.first[terms]) & (weights > 0)
        terms, weights = terms[here], weights[here]
        read, ends = self.first[terms], self.first[terms + 1]
        reached = read.copy()
        seen = np.zeros(self.docs, dtype=bool)
        seen_places = np.zeros(len(self.keys), dtype=bool)
        step = 4
        while len(terms):
            new = np.unique(np.concatenate([self.listed_doc[a:b] for a, b in zip(read.tolist(), np.minimum(read + step, ends).tolist())]))
            new = new[~seen[new]]
            if len(new):
                seen[new] = True
                wanted = terms[:, None] * self.docs + new
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                holds = self.keys[at] == wanted
                seen_places[self.place[at[holds]]] = True
                scores = (np.where(holds, self.impact[at], 0) * weights[:, None]).sum(axis=0)
                known = self._highest(np.append(known[0], scores), np.append(known[1], ids[new]), k)
            for i, (a, b) in enumerate(zip(reached.tolist(), ends.tolist())):
                open_places = np.flatnonzero(~seen_places[a:b])
                reached[i] = a + open_places[0] if len(open_places) else b
            left = reached < ends
            if not left.any():
                break
            limit = (self.listed_impact[np.maximum(reached - 1, self.first[terms])] * weights)[left].sum()
            if len(known[0]) == k and limit < known[0][-1]:
                break
            read, step = np.maximum(np.minimum(read + step, ends), reached), step * 2
        return known

    @staticmethod
    def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))[:k]
        return scores[order], ids[order]


def _search(docs: DataFrame, id_col: str, text_col: str, asked: pa.Table, query_type: T.DataType, totals: tuple[int, int], k: int, block_bytes: int) -> DataFrame:
    """The ``k`` best documents of each task for every query in ``asked`` (``query_id, term, weight``, sorted by query)."""
    asked = asked.combine_chunks()
    distinct = asked.column("term").unique().to_pylist()
    numbers = {term: i for i, term in enumerate(distinct)}
    terms = np.array([numbers[t] for t in asked.column("term").to_pylist()], dtype=np.int64)
    weights = asked.column("weight").to_numpy()
    query = asked.column("query_id").combine_chunks().dictionary_encode("encode").indices.to_numpy()
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(query)) + 1, [len(query)]]).tolist()
    query_ids = asked.column("query_id").take(pa.array(bounds[:-1])).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64),) * 2] * (len(bounds) - 1)
        for batch in batches:
            all_ids = batch.column(0).fill_null(LAST).to_numpy()
            for first, texts in in_portions(batch.column(1), block_bytes):
                lists = ImpactLists(texts, numbers, *totals)
                ids = all_ids[first : first + len(texts)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    best[i] = lists.best(terms[a:b], weights[a:b], ids, k, best[i])
        for i, (scores, ids) in enumerate(best):
            names = pa.array(ids, mask=ids == LAST)
            yield pa.RecordBatch.from_arrays([query_ids.take(pa.array([i] * len(ids), pa.int64())), names, pa.array(scores)], ["query_id", "doc_id", "score"])

    schema = T.StructType([T.StructField("query_id", query_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = 16_000_000,
    block_terms: int = 200_000,
) -> DataFrame:
    """``query_id, rank`` (from 1)``, doc_id, score`` of the ``k`` best documents for each query.

    A document scores the sum, over the query's distinct words, of the word's
    weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` times the document's
    impact for it (see ``ImpactLists``). Equal scores go to the smaller id. Only
    scores above 0 count, so a query may have fewer results, or none.

    Each task indexes its documents a block of ``block_bytes`` at a time and
    carries each query's kth score from block to block, so most blocks are left
    after a few positions. Tasks return at most ``k`` rows a query. Queries go
    to the tasks in parts of about ``block_terms`` words, or one query.

    ``docs`` needs integer ids; a NULL id comes last among equals. NULL and empty
    texts have no words: such documents are not counted, such queries find
    nothing. Rows that repeat are documents of their own, while rows that share a query's
    id are one query.
    """
    terms = materialize(_terms(queries, query_id_col, query_text_col))
    stats = materialize(_statistics(docs, text_col, HashFilter(_term_hashes(terms), F.col("hash"))))
    totals = stats.where("term is null").select("docs", "words").first() or (0, 0)
    weight = F.floor(1000 * F.log((2 * F.lit(totals[0]) + 2) / (2 * F.col("docs") + 1))).cast("long")
    parts = max(1, -(-terms.count() // block_terms))
    weighted = terms.join(stats.select("term", weight.alias("weight")), "term")
    weighted = materialize(weighted.select("query_id", "term", "weight", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")))

    found = None
    for part in range(parts):
        asked = weighted.where(F.col("part") == part).drop("part").orderBy("query_id", "term").toArrow()
        if len(asked):
            best = _search(docs, id_col, text_col, asked, terms.schema["query_id"].dataType, tuple(totals), k, block_bytes)
            found = best if found is None else found.union(best)
    if found is None:
        schema = T.StructType([terms.schema["query_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
        found = docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.where("score > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _term_hashes(terms: DataFrame) -> DataFrame:
    """``hash`` of each distinct term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([_hash(t.as_py()) for t in batch.column(0)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["hash"])

    return terms.select("term").distinct().mapInArrow(run, "hash long")
