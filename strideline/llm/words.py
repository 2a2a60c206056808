"""Words of whole texts as bytes, their hashes, and a filter of fixed size for sets of hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every byte outside a word becomes a space: words are ASCII letters, in lower case, digits and all beyond ASCII.
_FOLD = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Stands between two texts; no word holds it.
_MARK = b"-"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; NULL has none."""
    return text.translate(_FOLD).split() if text else []


class _Hashes(dict):
    """Hash of each word, from a cache of bounded size."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word) >> 1
        if len(word) < 40:
            if len(self) >= 100_000:
                self.clear()
            self[word] = value
        return value


_hashes = _Hashes()


def hashed_words(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of ``texts`` with a mark after each text, their hashes, and the places of the marks."""
    words = (b" - ".join([(t or b"").translate(_FOLD) for t in texts]) + b" -").split()
    hashes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    return words, hashes, np.flatnonzero(hashes == np.uint64(_hashes[_MARK]))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, as signed 64-bit integers."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


class HashFilter:
    """Which hashes may belong to a set: never wrong for its members, and of one size for sets of any size."""

    def __init__(self, hashes: DataFrame, column: Column, bits: int = 25):
        """``column`` of ``hashes`` holds 64-bit hashes; their first ``bits`` bits are kept as a map of 2 ** bits bits."""
        self.shift = np.uint64(64 - bits)
        slot = F.shiftrightunsigned(column, 64 - bits)
        blocks = hashes.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("map"))
        self.map = np.zeros(2**bits // 8, dtype=np.uint8)
        for block, part in blocks.collect():
            self.map[block * 4096 : (block + 1) * 4096] = np.frombuffer(part, dtype=np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) >> self.shift
        return (self.map[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def in_portions(column, most_bytes: int):
    """Index of the first value and the values of consecutive portions of an Arrow binary column, about ``most_bytes`` each."""
    start, held, size = 0, [], 0
    for i, value in enumerate(column):
        held.append(value.as_py())
        size += len(held[-1] or b"")
        if size >= most_bytes:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
