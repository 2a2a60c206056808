"""Token counts of the sections of each document, from one encoding of its whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strideline.llm.tokens import token_encoder, tokenizer_dir

#: Who gets a token that reaches over a boundary: the section of its first character, of its last, or of most of its bytes.
RULES = ("first", "last", "most")


def line_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the lines of a text; a line break belongs to the line that it ends."""
    ends = np.flatnonzero(raw == 10) + 1
    if not len(ends) or ends[-1] != len(raw):
        ends = np.append(ends, len(raw))
    return np.append(0, ends[:-1]), ends


def attribute(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section: an interval join of two sorted lists of spans.

    ``starts`` and ``ends`` are sorted spans that do not overlap. A token
    outside of every section counts for none.
    """
    token_starts = np.append(0, token_ends[:-1])
    if not len(token_ends) or not len(starts):
        return np.zeros(len(starts), dtype=np.int64)
    first = np.searchsorted(ends, token_starts, side="right")  # first section that ends after the token starts
    last = np.searchsorted(starts, token_ends, side="left") - 1  # last section that starts before the token ends
    owner = (last if rule == "last" else first).copy()
    touches = first <= last
    if rule == "most":
        for i in np.flatnonzero(first < last).tolist():
            held = range(first[i], last[i] + 1)
            owner[i] = max(held, key=lambda s: (min(ends[s], token_ends[i]) - max(starts[s], token_starts[i]), -s))
    elif rule == "first":
        touches &= starts[np.minimum(owner, len(starts) - 1)] <= token_starts
    else:
        touches &= ends[np.maximum(owner, 0)] >= token_ends
    return np.bincount(owner[touches], minlength=len(starts))


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sections_col: str | None = None,
    rule: str = "first",
    folder: str | None = None,
) -> DataFrame:
    """Tokens of each section of each document, with each text encoded once and whole.

    ``sections_col`` holds an array of structs whose first two fields are the
    start and end (exclusive) of a section in code points, sorted and without
    overlap; without it the sections are the lines. A token that reaches over
    a boundary goes wholly to one section by ``rule`` (see ``RULES``), so the
    counts of sections that cover a text add up to those of the text.

    Returns ``doc_id, section`` (from 0), ``start, end, tokens, doc_tokens``. A
    NULL or empty text has one empty line of 0 tokens; a NULL or empty array of
    sections gives no row. Repeated rows are counted one by one.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    folder = tokenizer_dir(folder)
    longs = ["section", "start", "end", "tokens", "doc_tokens"]
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *[T.StructField(c, T.LongType()) for c in longs]])

    def measure(encoder, text: str, sections) -> np.ndarray:
        data = text.encode()
        raw = np.frombuffer(data, dtype=np.uint8)
        ids = encoder.encode(text)
        token_ends = np.cumsum(encoder.byte_lengths[ids])
        if len(data) == len(text):
            chars = None
        else:  # code points before each byte
            chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
        if sections is None:
            starts, ends = line_spans(raw)
        else:
            spans = np.array([list(s.values())[:2] for s in sections], dtype=np.int64).reshape(-1, 2)
            starts, ends = spans[:, 0], spans[:, 1]
            if chars is not None:
                lead = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
                starts, ends = lead[np.minimum(starts, len(lead) - 1)], lead[np.minimum(ends, len(lead) - 1)]
        tokens = attribute(token_ends, starts, ends, rule)
        if chars is not None:
            starts, ends = chars[starts], chars[ends]
        return np.stack([np.arange(len(starts)), starts, ends, tokens, np.full(len(starts), len(ids))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(folder)
        for batch in batches:
            sections = batch.column(2) if sections_col else None
            found = [
                measure(encoder, text.as_py() or "", None if sections is None else sections[i].as_py() or [])
                for i, text in enumerate(batch.column(1))
            ]
            if found:
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [x.shape[1] for x in found])))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, np.concatenate(found, axis=1))], schema.names)

    return docs.select(id_col, text_col, *[sections_col] * bool(sections_col)).mapInArrow(run, schema)
