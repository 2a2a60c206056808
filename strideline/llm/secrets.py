"""Find credentials in texts: one automaton pass over all bytes, then exact matches where it struck."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strideline.llm.automaton import Automaton, least_match


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds it, and matches whose ``group`` is shorter than ``least`` are dropped.

    Only single characters may stand before the last repeat of that group.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"

#: In the order in which spans of one start are listed.
RULES = (
    Rule("assign", rf"{_NAME}([A-Za-z0-9+/_.=-]+)", group=1, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]+", least=24),
    Rule("web_key", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", least=24),
)


#: After so many repeats it is time to look closer; counting on would only multiply the states.
LONG_ENOUGH = {"code_host": 1, "chat": 1, "web_key": 1, "payment": 1}


@lru_cache(maxsize=4)
def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """The one automaton of all rules; takes a few seconds, so jobs build it once and send it to their tasks.

    It strikes as soon as a match is long enough to be kept, or so long that it
    is rare in plain text.
    """
    return Automaton([least_match(r.pattern, r.group, r.least, LONG_ENOUGH.get(r.kind, r.least)) for r in rules])


def find_spans(texts: list[str], automaton: Automaton, rules: tuple[Rule, ...] = RULES) -> dict[int, list[tuple[int, int, str]]]:
    """Spans (start, end, kind) in code points of the secrets in each text that has any, by its index.

    The texts' bytes are scanned as one buffer. Only the stretches in which the
    automaton saw a match end are searched again, each whole by every pattern;
    as no match crosses their bounds, this finds what a search of the whole
    text would: the leftmost matches of each kind that do not overlap.
    """
    patterns = [(r, re.compile(r.pattern, re.ASCII)) for r in rules]
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(raw)
    buffer = np.frombuffer(data, dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    order = {r.kind: i for i, r in enumerate(rules)}
    found: dict[int, list[tuple[int, int, str]]] = {}
    for start, end in automaton.matching_spans(buffer):
        for i in range(int(np.searchsorted(ends, start, side="right")), len(raw)):
            text_start = int(ends[i]) - len(raw[i]) - 1
            if text_start >= end:
                break
            a, b = max(start, text_start), min(end, int(ends[i]) - 1)
            part = data[a:b].decode("utf-8", "surrogatepass")
            spans = [
                (m.start(), m.end(), rule.kind)
                for rule, pattern in patterns
                for m in pattern.finditer(part)
                if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
            if spans:
                before = int(np.count_nonzero((buffer[text_start:a] & 0xC0) != 0x80))
                found.setdefault(i, []).extend((s + before, e + before, kind) for s, e, kind in spans)
    for spans in found.values():
        spans.sort(key=lambda s: (s[0], order[s[2]]))
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, buffer_chars: int = 8_000_000) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end`` (code points, end exclusive) sorted by start.

    Every text is read whole, about ``buffer_chars`` characters at a time.
    Every row is returned; NULL, empty and clean texts have an empty array.
    """
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("secrets", spans)])
    arrow_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    automaton = compile_rules(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[dict]] = []
            texts: list[str] = []

            def scan() -> None:
                found = find_spans(texts, automaton, rules)
                rows.extend([{"kind": k, "start": s, "end": e} for s, e, k in found.get(i, ())] for i in range(len(texts)))
                texts.clear()

            held = 0
            for text in batch.column(1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= buffer_chars:
                    scan()
                    held = 0
            if texts:
                scan()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, arrow_spans)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
