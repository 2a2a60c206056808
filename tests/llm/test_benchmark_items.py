"""Benchmark passages and ranked search against brute force. All texts are made up for the tests."""

import math
import random
import re

from strideline.llm.decontamination import find_items
from strideline.llm.search import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_items(docs, items, window):
    out = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            size = min(window, len(asked))
            for a in range(len(asked) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == asked[a : a + size]:
                        hit.update(range(b, b + size))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_items_found_equal_a_plain_search(spark):
    rng = random.Random(8)
    alphabet = ["a", "B", "cc", "é", "Ü1", "7", "the", "of"]
    items = [(i, " ".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 20])))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "- , -"), (103, items[0][1]), (103, items[1][1]), (9, "nowhere to be found at all")]
    docs = [(i, rng.choice([" ", ", ", "\n", "--"]).join(rng.choices(alphabet, k=rng.choice([0, 1, 4, 30, 200])))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, docs[5][1]), (202, docs[5][1]), (None, docs[6][1])]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window_words=6)
    rows = found.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == brute_items(docs, items, 6)
    assert all(len({w for s in r.spans for w in range(s.start, s.end)}) == r.n_hit for r in rows)


def test_items_in_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("x", "GAP"), ("y", "line 7 of a very long text with words to fill"), (None, "same")], "item_id string, text string")
    rows = find_items(odd_docs, items).collect()
    assert len(rows) == odd_docs.count()
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in rows if r.n_hit) == [(5, 11, ["y"]), (6, 11, ["y"]), (7, 1, ["x"]), (8, 1, []), (8, 1, [])]
    assert find_items(no_docs, items).count() == 0
    assert not any(r.n_hit for r in find_items(odd_docs, items.limit(0)).collect())


def brute_search(docs, queries, k):
    texts = [(doc_id, words(text)) for doc_id, text in docs]
    n_docs, n_words = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    asked = {}
    for query_id, text in queries:
        asked.setdefault(query_id, set()).update(words(text))
    out = []
    for query_id, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in texts) + 1))) for t in terms}
        scored = []
        for doc_id, own in texts:
            m = 10 + 90 * len(own) * n_docs // n_words
            scored.append((-sum(weight[t] * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t in terms), doc_id is None, doc_id or 0))
        best = [s for s in sorted(scored) if s[0] < 0][:k]
        out += [(query_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(9)
    alphabet = [f"w{i}" for i in range(60)]
    odds = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(rng.choices(alphabet, odds, k=rng.choice([0, 1, 3, 10, 40, 300])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(None, "w1 w2"), (2000, None), (2001, "w1 w2"), (2001, "w1 w2")]
    queries = [(i, " ".join(rng.choices(alphabet, k=rng.choice([1, 2, 8, 30])))) for i in range(30)]
    queries += [(50, None), (51, ""), (52, "unseen"), (53, "W1, w2!"), (54, "w1"), (54, "w9 w9"), (None, "w3")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    for settings in ({}, {"block_bytes": 2000, "block_terms": 40}):
        found = sorted(map(tuple, ranked_search(*frames, k=7, **settings).collect()), key=str)
        assert found == brute_search(docs, queries, 7)


def test_search_in_odd_and_empty_tables(spark, odd_docs, no_docs):
    queries = odd_docs.selectExpr("doc_id item_id", "text")
    rows = ranked_search(odd_docs, queries, k=3).collect()
    assert {r.doc_id for r in rows if r.query_id == 8} == {8} and {r.doc_id for r in rows if r.query_id is None} == {None}
    assert ranked_search(no_docs, queries).count() == 0 and ranked_search(odd_docs, queries.limit(0)).count() == 0
