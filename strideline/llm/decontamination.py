"""Find passages of benchmark items in documents, by a set join on each passage's rarest shingle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.frames import materialize
from strideline.llm.words import HashFilter, hashed_words, in_portions, run_hashes, words_of

PORTION = 2_000_000  # bytes of text taken at a time


def _windows(items: DataFrame, id_col: str, text_col: str, window_words: int, shingle_words: int) -> DataFrame:
    """``item_id``, ``window`` (its words), ``span`` (words a shingle) and ``shingles`` (hashes) of every window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                own = words_of(text.as_py())
                if not own:
                    continue
                size = min(len(own), window_words)
                span = min(size, shingle_words)
                shingles = run_hashes(hashed_words([text.as_py()])[1][:-1], span)
                for first in range(0, len(own) - size + 1, 10_000):
                    starts = range(first, min(first + 10_000, len(own) - size + 1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([i] * len(starts))),
                            pa.array([own[s : s + size] for s in starts], pa.list_(pa.binary())),
                            pa.array([span] * len(starts), pa.int32()),
                            pa.array([shingles[s : s + size - span + 1] for s in starts], pa.list_(pa.int64())),
                        ],
                        ["item_id", "window", "span", "shingles"],
                    )

    fields = [("item_id", items.schema[id_col].dataType), ("window", T.ArrayType(T.BinaryType())), ("span", T.IntegerType()), ("shingles", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField(*f) for f in fields])
    return items.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def _shingle_counts(docs: DataFrame, text_col: str, wanted: HashFilter, spans: list[int]) -> DataFrame:
    """How often the ``wanted`` shingles (``shingle``, ``count``) occur in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_portions(batch.column(0), PORTION):
                _, hashes, _ = hashed_words(texts)
                for span in spans:
                    shingles = run_hashes(hashes, span)
                    found, count = np.unique(shingles[wanted.may_hold(shingles)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["shingle", "count"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "shingle long, count long")
    return counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _marked_documents(docs: DataFrame, id_col: str, text_col: str, wanted: HashFilter, reaches: dict[int, int]) -> DataFrame:
    """Per row of ``docs`` its id, ``n_words`` and ``marks``: where a ``wanted`` shingle stands, with the words around it.

    ``before`` of the words in ``around`` stand before the shingle. ``reaches``
    gives for each length of shingle how many words to keep on either side.
    """
    fields = [("shingle", T.LongType()), ("at", T.LongType()), ("before", T.IntegerType()), ("around", T.ArrayType(T.BinaryType()))]
    mark = T.StructType([T.StructField(*f) for f in fields])
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("marks", T.ArrayType(mark))])
    arrow_marks = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.binary()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch.column(1), PORTION):
                words, hashes, ends = hashed_words(texts)
                starts = np.append(0, ends[:-1] + 1)
                marks: list[list[dict]] = [[] for _ in texts]
                for span, reach in reaches.items():
                    shingles = run_hashes(hashes, span)
                    places = np.flatnonzero(wanted.may_hold(shingles))
                    owners = np.searchsorted(ends, places)
                    for at, i, shingle in zip(places.tolist(), owners.tolist(), shingles[places].tolist()):
                        start, end = int(starts[i]), int(ends[i])
                        if at + span <= end:
                            low = max(start, at - reach)
                            marks[i].append({"shingle": shingle, "at": at - start, "before": at - low, "around": words[low : min(end, at + span + reach)]})
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(ends - starts), pa.array(marks, arrow_marks)], schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` of every row of ``docs``: what it holds of ``items``.

    An item is found by its windows of ``window_words`` consecutive words, or by
    all of its words if it has fewer. ``spans`` lists the stretches of words (``start``,
    ``end``, exclusive) that equal a window, ``n_hit`` counts the words in any of
    them, and ``items`` holds the ids of the items found, sorted as strings.

    A document that holds a window holds all of its shingles, so the rarest one,
    by its count in ``docs``, is prefix enough. Documents and windows are joined
    on that shingle alone. Windows with a shingle that no document has are gone
    by then, and a pair must leave room in the document for the window's words
    before and after the shingle. What is left is compared word by word. What tasks
    are sent to look for is a filter of fixed size, whatever the number of items.

    NULL and empty texts have no words: such documents get zeros and empty
    arrays, such items are never found. Rows that repeat are documents of their
    own. Items without an id count for the words hit but are not listed.
    """
    windows = _windows(items, item_id_col, item_text_col, window_words, shingle_words)
    windows = materialize(windows.withColumn("number", F.monotonically_increasing_id()))
    spans = sorted(r.span for r in windows.select("span").distinct().collect())  # at most `shingle_words` values
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    counts = materialize(_shingle_counts(docs, text_col, HashFilter(shingles, F.col("shingle")), spans))

    each = windows.select("number", F.size("shingles").alias("shingles"), F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle")
    rarest = F.min(F.struct("count", "offset", "shingle"))
    rarest = each.groupBy("number").agg(rarest.alias("rarest"), F.count("*").alias("present"), F.first("shingles").alias("shingles")).where("present = shingles")
    prefixes = materialize(windows.join(rarest.select("number", "rarest.offset", "rarest.shingle"), "number").select("item_id", "window", "offset", "shingle"))

    reaches = {span: window_words - span if span == shingle_words else 0 for span in spans}  # a shorter shingle is a whole window
    marked = _marked_documents(docs, id_col, text_col, HashFilter(prefixes, F.col("shingle")), reaches)
    marked = materialize(marked.withColumn("row", F.monotonically_increasing_id()))
    pairs = marked.select("row", F.explode("marks").alias("mark")).select("row", "mark.*").join(prefixes, "shingle")
    first, size = F.col("before") - F.col("offset"), F.size("window")
    fits = (first >= 0) & (first + size <= F.size("around"))
    same = F.when(fits, F.slice("around", F.greatest(first, F.lit(0)) + 1, size) == F.col("window"))
    start = F.col("at") - F.col("offset")
    found = pairs.where(same).select("row", F.struct(start.alias("start"), (start + size).alias("end")).alias("span"), F.col("item_id").cast("string").alias("item"))
    found = found.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))

    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach"))
    cover = lambda done, s: F.struct(
        (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["reach"]))).alias("hit"), F.greatest(done["reach"], s["end"]).alias("reach")
    )
    out = marked.drop("marks").join(found, "row", "left")
    out = out.withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)))
    return out.select("doc_id", "n_words", F.aggregate("spans", nothing, cover)["hit"].alias("n_hit"), "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
