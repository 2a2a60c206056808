"""Encoding, packing and token counts, against the published tokenizer and exact round trips."""

import os
from collections import defaultdict

import numpy as np
import pytest

from strideline.llm.packing import BETWEEN_DOCUMENTS, choose_cuts, pack
from strideline.llm.token_counts import RULES, attribute, count_tokens
from strideline.llm.tokens import token_encoder

TEXTS = ["", " ", "a  b", " a", "a ", "a\n\nb", "a \nb", "\n", "don't stop, now.", "a\tb c", "é\n a", "tab\r\nend", "x" * 3000, " " * 2000 + "y",
         "Größe und maß, 12,5 kg.", " wide gap", "emoji \U0001F600 end"]

TEXTS += ["<|endoftext|>", "one <|endoftext|>  two<|endoftext|><|endoftext|>\n", " " * 2000 + "<|endoftext|>" + " " * 1500 + "z", "<|endoftext|", "a b<|endoftext|>c d"]


def published(folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_published_tokenizer(vocabulary):
    encode, encoder = published(vocabulary), token_encoder(vocabulary)
    for text in TEXTS:
        assert encoder.encode(text).tolist() == encode(text), repr(text[:20])


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(1)
    for _ in range(100):
        positions = np.append(0, np.cumsum(random.integers(1, 9, 9))).tolist()
        penalties = [0, *random.integers(0, 5, 8).tolist(), 0]
        cuts = choose_cuts(positions, penalties, 10)
        cost = lambda c: sum(10 - (positions[b] - positions[a]) + penalties[b] for a, b in zip(c, c[1:]))
        best = {0: (0, [0])}
        for j in range(1, len(positions)):
            best[j] = min((best[i][0] + 10 - (positions[j] - positions[i]) + penalties[j], [*best[i][1], j]) for i in range(j) if positions[j] - positions[i] <= 10)
        assert cost(cuts) == best[len(positions) - 1][0]
    assert BETWEEN_DOCUMENTS == 0


@pytest.mark.parametrize("gather", [500, 2_000_000])
def test_packed_pieces_rebuild_every_document(odd_docs, vocabulary, gather):
    encode = published(vocabulary)
    expected = sorted(((r.doc_id or 0, [*encode(r.text), 0]) for r in odd_docs.collect()), key=str)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in pack(odd_docs, capacity=128, folder=vocabulary, gather=gather).collect():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        sequences[r.sequence_id].append((r.offset, len(ids)))
        documents[r.doc_id or 0].append((r.sequence_id, r.offset, r.start, ids))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    found = []
    for doc, pieces in documents.items():
        for _, _, start, ids in sorted(pieces):
            if start == 0:
                found.append((doc, []))
            assert len(found[-1][1]) == start
            found[-1][1].extend(ids)
    assert sorted(found, key=str) == expected


def test_every_rule_counts_every_token_once(odd_docs, vocabulary):
    for rule in RULES:
        totals, whole = defaultdict(int), {}
        for r in count_tokens(odd_docs, rule=rule, folder=vocabulary).collect():
            totals[r.doc_id] += r.tokens
            whole[r.doc_id] = r.doc_tokens
        totals[8] //= 2  # the row that repeats
        assert totals == whole


def test_boundary_tokens_follow_the_rule():
    ends, starts_of, ends_of = np.array([3, 7, 10]), np.array([0, 4]), np.array([4, 10])  # the second token has 1 and 3 bytes in the sections
    assert [attribute(ends, starts_of, ends_of, rule).tolist() for rule in RULES] == [[2, 1], [1, 2], [1, 2]]


def test_given_sections_count_in_code_points(spark, vocabulary):
    docs = spark.createDataFrame([(1, "éé one two", [(3, 6), (7, 10)])], "doc_id long, text string, parts array<struct<a:long,b:long>>")
    rows = count_tokens(docs, sections_col="parts", rule="last", folder=vocabulary).orderBy("section").collect()
    assert [(r.start, r.end, r.tokens) for r in rows] == [(3, 6, 1), (7, 10, 1)]


def test_empty_table(no_docs, vocabulary):
    assert pack(no_docs, folder=vocabulary).count() == 0 and count_tokens(no_docs, folder=vocabulary).count() == 0
