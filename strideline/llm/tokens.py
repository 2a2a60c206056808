"""Byte-level BPE encoding of whole texts with a published vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: The split pattern of the vocabulary: contractions, letters, numbers, other marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token; its id comes after all others.
SPECIAL = "<|endoftext|>"

_LONG_GAP = re.compile(r"\s{1000}")


def _single_gaps(text: str) -> bool:
    """Whether every gap between words is one space or one line break, with none at either end."""
    if not text or text[0] in " \n" or text[-1] in " \n" or any(gap in text for gap in ("  ", " \n", "\n ", "\n\n")):
        return False
    return text.replace("\n", " ").isprintable()  # no other white space


class _Words(dict):
    """Ids (little-endian 32-bit) of a word with the white space before it; holds a bounded number of words."""

    def __init__(self, core, most: int):
        super().__init__()
        self.core, self.most = core, most
        self.marks = {mark: self._packed(core.encode_ordinary(mark)) for mark in ",.\n"}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece of the split pattern
            ids = self._packed(self.core.encode_single_piece(f" {word}".encode()))
        elif word[-1] in ",." and word[:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        elif word[0] == "\n":
            ids = self.marks["\n"] + self._packed(self.core.encode_ordinary(word[1:]))
        else:
            ids = self._packed(self.core.encode_ordinary(f" {word}"))
        if len(word) < 40:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class TokenEncoder:
    """Encodes texts to the ids of ``byte_bpe_50k``; where the special token's string stands in a text, it gives that token's id.

    No token reaches across a single space or line break between two words, so
    a text whose gaps are all of that kind is encoded word by word through a
    cache. Other texts are encoded as one.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k", cached_words: int = 200_000):
        import tiktoken

        self.folder, self.name = folder, name
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        core = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self._encode = core.encode_ordinary
        self._words = _Words(core, cached_words)
        tokens = [*sorted(ranks, key=ranks.__getitem__), SPECIAL.encode()]
        self._special = np.array([len(ranks)], dtype="<u4")
        #: UTF-8 bytes of each id.
        self.byte_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        #: Whether a sentence or line may end after the id.
        self.ends_sentence = np.array([t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n") for t in tokens])

    @lru_cache(maxsize=1)
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, f"{self.name}.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, as unsigned 32-bit integers."""
        if SPECIAL in text:
            pieces = [self.encode(part) if part else self._special[:0] for part in text.split(SPECIAL)]
            return np.concatenate([pieces[0], *[ids for piece in pieces[1:] for ids in (self._special, piece)]])
        if _single_gaps(text):
            words = text.replace("\n", " \n").split(" ")
            first = array("I", self._encode(words[0])).tobytes()
            return np.frombuffer(first + b"".join(map(self._words.__getitem__, words[1:])), dtype="<u4")
        if _LONG_GAP.search(text):  # deep recursion in the fast encoder
            return np.array(self._slow().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self._encode(text), dtype="<u4")


@lru_cache(maxsize=2)
def token_encoder(folder: str) -> TokenEncoder:
    """The encoder of this process for the vocabulary files in ``folder``."""
    return TokenEncoder(folder)


def tokenizer_dir(folder: str | None = None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
