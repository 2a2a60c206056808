"""Pack token streams into training sequences by order-preserving dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strideline.llm.tokens import token_encoder, tokenizer_dir

#: Cost of a cut, in padding tokens: between documents, between sentences, inside a sentence.
BETWEEN_DOCUMENTS, BETWEEN_SENTENCES, INSIDE_SENTENCE = 0, 2, 12
#: Tokens between the cuts allowed inside a sentence.
TRUNCATION_STEP = 32


def choose_cuts(positions: list[int], penalties: list[int], capacity: int) -> list[int]:
    """Indices of the positions to cut at, the first and last included, of least padding plus penalties.

    Neighbouring positions are at most ``capacity`` apart. A sequence from i to
    j pads ``capacity - (p[j] - p[i])``, so the best start for j is the one of
    least ``cost[i] + p[i]`` within reach; a queue with rising values keeps it
    at the front, and each position enters and leaves once.
    """
    came_from = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])  # cost + position, position, index
    for j in range(1, len(positions)):
        end = positions[j]
        reach = end - capacity
        while queue[0][1] < reach:
            queue.popleft()
        value, _, came_from[j] = queue[0]
        value += capacity + penalties[j]  # the cost of j is value - end, to which its position is added again
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return cuts[::-1]


def cut_points(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which the stream may be cut, from 0 to its end, and the penalty of each.

    Inside a sentence there is one every ``TRUNCATION_STEP`` tokens.
    """
    penalty = np.full(len(ids) + 1, -1, dtype=np.int16)
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = BETWEEN_SENTENCES
    penalty[document_ends] = BETWEEN_DOCUMENTS
    penalty[[0, -1]] = BETWEEN_DOCUMENTS
    place = np.arange(len(penalty), dtype=np.int32)
    since = place - np.maximum.accumulate(np.where(penalty >= 0, place, 0))
    penalty[(since > 0) & (since % min(TRUNCATION_STEP, capacity) == 0)] = INSIDE_SENTENCE
    points = np.flatnonzero(penalty >= 0)
    return points, penalty[points]


class _Stream:
    """Tokens of documents in order, cut into sequences whenever enough have gathered."""

    def __init__(self, encoder, capacity: int, end_id: int, first_sequence: int):
        self.encoder, self.capacity, self.end_id, self.sequence = encoder, capacity, end_id, first_sequence
        self.keys: list = []
        self.starts: list[int] = []  # where in its document the held part begins
        self.totals: list[int] = []
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, key, text: str | None) -> None:
        ids = np.append(self.encoder.encode(text or ""), np.uint32(self.end_id))
        self.keys.append(key)
        self.starts.append(0)
        self.totals.append(len(ids))
        self.held.append(ids)
        self.size += len(ids)

    def pieces(self, last: bool) -> dict[str, list]:
        """The pieces of all finished sequences; without ``last``, the final sequence stays for later."""
        ids = np.concatenate(self.held) if self.held else np.zeros(0, dtype=np.uint32)
        ends = np.cumsum([len(x) for x in self.held])
        if not len(ids):
            return {}
        points, penalties = cut_points(ids, ends, np.append(self.encoder.ends_sentence, False), self.capacity)
        points = points.tolist()
        cuts = [points[i] for i in choose_cuts(points, penalties.tolist(), self.capacity)]
        if not last:
            cuts.pop()
        cuts = np.array(cuts)
        bounds = np.union1d(cuts, np.append(0, ends[ends < cuts[-1]]))
        begin, end = bounds[:-1], bounds[1:]
        document = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        document_start = np.append(0, ends)[document]
        raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
        out = {
            "id": [self.keys[d] for d in document.tolist()],
            "start": (begin - document_start + np.array(self.starts)[document]).tolist(),
            "ids": [bytes(raw[4 * b : 4 * e]) for b, e in zip(begin.tolist(), end.tolist())],
            "doc_tokens": np.array(self.totals)[document].tolist(),
            "sequence_id": (sequence + self.sequence).tolist(),
            "offset": (begin - cuts[sequence]).tolist(),
        }
        self.sequence += len(cuts) - 1
        self._keep_from(int(cuts[-1]), ends, ids)
        return out

    def _keep_from(self, cut: int, ends: np.ndarray, ids: np.ndarray) -> None:
        first = int(np.searchsorted(ends, cut, side="right"))
        done = cut - (int(ends[first - 1]) if first else 0)
        self.keys, self.starts, self.totals = self.keys[first:], self.starts[first:], self.totals[first:]
        bounds = [cut, *ends[first:].tolist()]
        self.held = [ids[a:b].copy() for a, b in zip(bounds, bounds[1:])]
        if self.starts:
            self.starts[0] += done
        self.size = len(ids) - cut


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    folder: str | None = None,
    gather: int = 500_000,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Documents keep the order of their partition, and nothing is shuffled. Cuts
    fall between documents, between sentences or, at the highest penalty, inside
    one, such that padding plus penalties are least. Each partition
    holds about ``gather`` tokens at a time and ends with one short sequence.

    Returns a row per piece: ``doc_id, start`` (tokens of the document before
    it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id,
    offset`` (place in the sequence). NULL texts count as empty and give the end
    token alone; NULL and repeated ids are packed like others.
    """
    folder = tokenizer_dir(folder)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None
        stream = _Stream(token_encoder(folder), capacity, end_id, TaskContext.get().partitionId() << 33)

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            if columns := stream.pieces(last):
                types = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types)], schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(key, text.as_py())
                if stream.size >= gather:
                    yield from emit(last=False)
        yield from emit(last=True)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
