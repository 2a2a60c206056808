"""Line and SimHash deduplication against brute force. All texts are made up for the tests."""

import random

import numpy as np

from strideline.llm.components import connected
from strideline.llm.line_dedup import drop_repeated_lines, rising_chain
from strideline.llm.simhash import chain_keys, drop_near_duplicates, fingerprint, near_duplicates, near_links


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_a_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    nodes = {n for p in pairs for n in p}
    rows = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == groups(pairs, nodes)
    assert len(rows) == len(nodes)


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for bits in (0, 1, 2, 3, 5):
        other = one.copy()
        for i in range(len(other)):
            for b in rng.choice(64, bits, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(b)
        shared = np.zeros(len(one), dtype=bool)
        for (_, a), (_, b) in zip(chain_keys(one, bits), chain_keys(other, bits)):
            shared |= a == b
        assert shared.all(), bits


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(b) for b in base}
    for b in base[:20]:
        for _ in range(30):
            for bit in rng.choice(64, rng.integers(1, 5), replace=False):
                b = b ^ (np.uint64(1) << np.uint64(bit))
            prints.add(int(b))
    values = np.array(sorted(prints), dtype=np.uint64)
    close = [(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1 :][np.bitwise_count(a ^ values[i + 1 :]) <= 3]]
    signed = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for most in (20_000, 7):  # with 7, most keys are too crowded for one task
        links = [(r.a % 2**64, r.b % 2**64) for r in near_links(signed, 3, most).collect()]
        assert set(map(frozenset, links)) <= set(map(frozenset, close))
        assert groups(links, prints) == groups(close, prints)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert found[1] == found[2] == found[3] == (0, 1)  # no words at all
    assert found[5] == found[6] and found[6][1] == 5
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9]
    assert near_duplicates(no_docs).count() == 0
    assert fingerprint("A b") == fingerprint("a  B\n") != fingerprint("b a")


def test_an_id_with_several_texts_is_several_documents(spark):
    passage = "a passage with words enough to be one " * 3
    rows = [(1, "first text of all"), (2, "first text of all"), (2, "quite another text"), (None, "quite another text"), (None, "and no id"), (None, "and no id")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "and no id"), (1, "first text of all"), (2, "quite another text")]

    rows = [(1, passage), (2, f"{passage}\nown line"), (2, "own first\nown second"), (2, "own first\nown second")]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == [passage, "own first\nown second", "own first\nown second", "own line"]


def test_rising_chain():
    assert [[3, 1, 2, 9, 4][i] for i in rising_chain([3, 1, 2, 9, 4])] == [1, 2, 4]
    assert rising_chain([]) == []


def dedup(spark, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    return [r.text for r in drop_repeated_lines(docs, **settings).orderBy("doc_id").collect()]


def test_repeated_passages_go_from_the_later_document(spark):
    one, two, three = (f"passage {n} " + "with words enough to be a passage of its own " * 2 for n in "abc")
    texts = [f"{one}\n{two}\nshort", f"mine\n{two}\n\n{one}\nshort", f"{three}\n{three}", f"x\n{three}\n{three}\n{one}", one]
    assert dedup(spark, texts) == [texts[0], "mine\n\nshort", texts[2], "x", ""]
    poem = "\n".join(f"verse {i} is short" for i in range(6))
    assert dedup(spark, [poem, f"title\n{poem}\nend"]) == [poem, "title\nend"]


def test_no_repeated_run_is_left_and_no_line_is_lost(spark):
    rng = random.Random(3)
    lines = [f"{i} " + "some words in a line that is long enough to count " * 2 for i in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)]
    kept = dedup(spark, texts)
    seen = set()
    for before, after in zip(texts, kept):
        own = [line for line in after.split("\n") if line]
        assert own == [line for line in before.split("\n") if line not in seen]
        seen.update(own)
    assert seen == {line for text in texts for line in text.split("\n")}


def test_every_passage_of_short_repeating_lines_goes(spark):
    x, y, z, w = (f"{c} line of some forty characters, made up"[:40] for c in "xyzw")
    assert dedup(spark, ["\n".join([x, "y", x, z, "w", z]), f"{x}\n{z}"]) == ["\n".join([x, "y", x, z, "w", z]), ""]
    assert dedup(spark, [f"{x}\n\n{y}", f"\n\n{x}\n\n{y}\n \n\t"], drop_emptied=True) == [f"{x}\n\n{y}"]

    rng = random.Random(7)
    alphabet = [x, y, z, w, "", "short", "a line of twenty chars"]
    texts = [[rng.choice(alphabet) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    expected = []
    for n, lines in enumerate(texts):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                block = lines[start:end]
                if sum(map(len, block)) >= 60 and any(block == other[i : i + len(block)] for other in texts[:n] for i in range(len(other))):
                    gone.update(range(start, end))
        expected.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    assert dedup(spark, ["\n".join(lines) for lines in texts]) == expected


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    out = drop_repeated_lines(odd_docs)
    rows = {r.doc_id: r for r in out.collect()}
    assert out.columns == odd_docs.columns and out.count() == odd_docs.count()
    assert rows[1].text is None and rows[6].text == "" and rows[5].text.startswith("line 0") and rows[None].text == "no id here"
    assert drop_repeated_lines(odd_docs, drop_emptied=True).count() == odd_docs.count() - 1
    assert drop_repeated_lines(no_docs).count() == 0
