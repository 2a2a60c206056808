"""Near-duplicate documents by SimHash, with candidates pruned by chains of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.components import connected
from strideline.llm.frames import carried, materialize

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of 64 bits: bit b is set if it is in over half of the XXH64 values of the word shingles.

    A-Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time. Fewer words than a shingle form one together; a
    text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row; NULL texts have no words."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def chain_keys(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys (kind, values) of which two fingerprints within ``max_bits`` share at least one.

    The fingerprint is a ring of eight segments. If all segments together
    differ in n bits, some start on the ring exists from which every chain of l
    consecutive segments differs in at most n * l / 8 bits. The segments whose
    budget is below one bit must be equal, and of those that follow while it is
    below two, all but one: each choice of that one gives a key.
    """
    budget = [max_bits * length // SEGMENTS for length in range(1, SEGMENTS + 1)]
    equal, nearly = budget.count(0), sum(b <= 1 for b in budget)
    kind = 0
    for start in range(SEGMENTS):
        ring = _rotate(prints, start * SEGMENT_BITS)
        for free in range(equal, max(nearly, equal + 1)):
            mask = 0
            for s in range(nearly):
                if s != free:
                    mask |= ((1 << SEGMENT_BITS) - 1) << (64 - SEGMENT_BITS * (s + 1))
            yield kind, ring & np.uint64(mask)
            kind += 1


def _rotate(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints if not bits else (prints << np.uint64(bits)) | (prints >> np.uint64(64 - bits))


def within(one: np.uint64 | np.ndarray, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which of ``others`` lie within ``max_bits`` of ``one``.

    Chains from segment ``start`` on are checked first, each against its share
    of the budget; only what keeps to all of them gets the full comparison. A
    pair dropped here has another start at which it passes.
    """
    differing = one ^ others
    keep = np.ones(len(others), dtype=bool)
    ring = _rotate(differing, start * SEGMENT_BITS)
    for length in range(2, SEGMENTS, 2):
        keep &= np.bitwise_count(ring >> np.uint64(64 - length * SEGMENT_BITS)) <= max_bits * length // SEGMENTS
    keep[keep] = np.bitwise_count(differing[keep]) <= max_bits
    return keep


def spanning_links(prints: np.ndarray, start: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``prints``: one fewer than the members of each component.

    Grows a component from any member, comparing each new member with all that
    are still outside, so a dense group of n costs n links, not n squared.
    """
    outside = prints
    while len(outside) > 1:
        frontier, outside = [outside[0]], outside[1:]
        while frontier and len(outside):
            member = frontier.pop()
            near = within(member, outside, start, max_bits)
            if near.any():
                yield from ((int(member), int(x)) for x in outside[near])
                frontier.extend(outside[near])
                outside = outside[~near]


def near_links(prints: DataFrame, max_bits: int = 3, most: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that connect all pairs within ``max_bits``.

    Fingerprints that share a key are compared in one task. If more than
    ``most`` share it, they are divided into parts of about that size, and each
    two parts are compared in a task of their own.
    """
    starts_of = max(1, len(list(chain_keys(np.zeros(1, dtype=np.uint64), max_bits))) // SEGMENTS)
    found_schema = "kind int, key long, a long, b long"  # a crowded key's fingerprints stand in ``a``, without a ``b``

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for kind, key in chain_keys(values, max_bits):
                columns = [pa.array(np.full(len(values), kind, dtype=np.int32)), pa.array(key.view(np.int64)), batch.column(0)]
                yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "fingerprint"])

    def compared(rows: DataFrame, most: float) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [np.zeros(0, dtype=np.int64)] * 3
            crowded = None  # a key whose first fingerprints were passed on

            def links(kinds, keys, values) -> Iterator[pa.RecordBatch]:
                bounds = np.flatnonzero((np.diff(keys) != 0) | (np.diff(kinds) != 0)) + 1
                bounds = [0, *bounds.tolist(), len(keys)]
                pairs = []
                for first, end in zip(bounds, bounds[1:]):
                    if end - first > most or (end > first and (kinds[first], keys[first]) == crowded):
                        columns = [pa.array(c[first:end], t) for c, t in zip((kinds, keys, values), (pa.int32(), pa.int64(), pa.int64()))]
                        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(end - first, pa.int64())], ["kind", "key", "a", "b"])
                    elif end - first > 1:
                        pairs.extend(spanning_links(values[first:end].view(np.uint64), int(kinds[first]) // starts_of, max_bits))
                linked = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
                none = [pa.nulls(len(linked), t) for t in (pa.int32(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*none, pa.array(linked[:, 0]), pa.array(linked[:, 1])], ["kind", "key", "a", "b"])

            for batch in batches:
                columns = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
                kinds, keys, _ = columns
                if not len(keys):
                    continue
                open_from = int(np.argmax((keys == keys[-1]) & (kinds == kinds[-1])))  # the last key may go on in the next batch
                if len(keys) - open_from > most:
                    crowded, open_from = (kinds[-1], keys[-1]), len(keys)
                yield from links(*[c[:open_from] for c in columns])
                held = [c[open_from:] for c in columns]
            if len(held[0]):
                yield from links(*held)

        ordered = rows.select("kind", "key", "fingerprint").repartition("kind", "key").sortWithinPartitions("kind", "key")
        return ordered.mapInArrow(run, found_schema)

    found = materialize(compared(prints.select("fingerprint").mapInArrow(keyed, "kind int, key long, fingerprint long"), most))
    crowded = found.where("b is null").select("kind", "key", F.col("a").alias("fingerprint"))
    sizes = crowded.groupBy("kind", "key").agg(F.greatest(F.lit(2), F.ceil(F.count("*") / most)).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"), F.col("other")
    split = crowded.join(sizes, ["kind", "key"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    two = F.xxhash64("key", F.least("own", other), F.greatest("own", other))
    split = split.where("own != other").select("kind", two.alias("key"), "fingerprint")
    return found.where("b is not null").union(compared(split, float("inf"))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits (below 8)
    are linked, and ``component_id`` is the smallest id reachable over links,
    its own included. Copies meet once, as one distinct fingerprint. Texts
    without words (NULL, empty, blank) share fingerprint 0 and link like any
    other. Rows with a NULL id link others and get the component's id, which is
    NULL only if no member has one. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected(near_links(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    first = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one of the smallest id.

    An id that names several texts names several documents, told apart by a
    hash of the text. Documents without an id come after all others of their
    group. Of rows that repeat both id and text any one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    found = near_duplicates(docs.select(key.alias("key"), text_col), "key", text_col, shingle_words, max_bits)
    marked = found.groupBy("doc_id").agg(F.first("component_id").alias("component_id"), F.count("*").alias("copies"))
    marked = materialize(marked.select(F.col("doc_id").alias("marked"), (F.col("doc_id") != F.col("component_id")).alias("extra"), "copies").where("extra or copies > 1"))
    rows = carried(docs, key=key)
    single = rows.join(marked, F.col("key") == F.col("marked"), "left_anti")
    repeated = rows.join(marked.where("not extra"), F.col("key") == F.col("marked"), "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")
