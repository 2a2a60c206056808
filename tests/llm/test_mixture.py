"""Mixing and sharding: apportionment against one seat at a time, targets, and exact counts."""

import random
from collections import Counter, defaultdict

from strideline.llm.mixture import mix_documents, mix_sizes, shard_quotas
from strideline.llm.sharding import interleave


def test_quotas_equal_dealing_seat_by_seat(spark):
    rng = random.Random(6)
    for block, shards in ((1, 3), (7, 4), (50, 16)):
        targets = {f"s{i}": float(rng.choice([0, 1, 3, 10, 250, 999])) for i in range(9)}
        frame = spark.createDataFrame(list(targets.items()), "source string, target double")
        found = {r.source: r.quotas for r in shard_quotas(frame, block, shards).collect()}
        held, order = dict.fromkeys(targets, 0), []
        while left := [s for s in targets if held[s] * block < targets[s]]:
            order.append(min(left, key=lambda s: ((2 * held[s] + 1) / targets[s], s)))
            held[order[-1]] += 1
        expected = defaultdict(lambda: [0] * shards)
        for seat, source in enumerate(order):
            expected[source][seat * shards // len(order)] += 1
        assert found == dict(expected)


def test_shards_of_the_mixture_show_its_weights(spark):
    docs = docs_of(spark, {"a": [40] * 500, "b": [30] * 2000, "c": [25] * 400})
    words = defaultdict(Counter)
    for r in mix_documents(docs, shards=4, shard_col="part").collect():
        words[r.part][r.source] += len(r.text.split())
    total = sum(words.values(), Counter())
    assert sorted(words) == [0, 1, 2, 3]
    assert all(abs(own[s] - total[s] / 4) <= 50 for own in words.values() for s in total)


def docs_of(spark, sizes):
    """``sizes``: words of each document by source."""
    rows = [(i, " ".join(["word"] * n), s) for i, (s, n) in enumerate((s, n) for s, each in sizes.items() for n in each)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_meet_their_targets(spark):
    sizes = {"a": [40] * 50, "b": [300] * 40, "c": [25] * 400, None: [1000, 10, 700]}
    rows = mix_sizes(docs_of(spark, sizes)).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    assert size == {s: sum(n) for s, n in sizes.items()}
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert target["a"] == 2 * size["a"] and target[None] == 2 * size[None]  # full; the rest is shared 2 to 1
    assert abs(target["b"] / target["c"] - 2) < 1e-9
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 64 for s in sizes)
    assert sorted(rows, key=str) == sorted(mix_sizes(docs_of(spark, sizes)).collect(), key=str)


def test_small_sources_meet_their_targets_too(spark):
    sizes = {"a": [20] * 10, "b": [10], "c": [300] * 40, "d": [1, 2, 3], "e": [7] * 30, "f": [20] * 30}
    rows = mix_sizes(docs_of(spark, sizes)).collect()
    target = {r.source: r.target for r in rows}
    assert target["a"] == 400 and target["b"] == 20
    for source in sizes:
        assert abs(sum(r.taken for r in rows if r.source == source) - target[source]) <= 0.5, source
    assert all(r.taken >= r.size for r in rows if r.target >= r.source_size)


def test_mixture_holds_the_words_taken(spark):
    docs = docs_of(spark, {"a": [40] * 50, "b": [300] * 20, "c": [25] * 100})
    words = Counter()
    for r in mix_documents(docs).collect():
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({r.doc_id: r.taken for r in mix_sizes(docs).collect() if r.taken})


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sizes(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.taken == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert mix_documents(odd_docs).columns == odd_docs.columns
    assert mix_sizes(no_docs).count() == 0 and mix_documents(no_docs).count() == 0


def test_shards_are_level_and_show_the_mixture(spark, odd_docs, no_docs):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None) for i in range(1003)]
    found = interleave(spark.createDataFrame(rows, "doc_id long, source string"), 10).collect()
    assert sorted(Counter(r.shard for r in found).values()) == [100] * 7 + [101] * 3
    for shard in range(10):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert 66 <= sum(r.source == "big" for r in own) <= 68
    single = interleave(spark.createDataFrame([(i, f"host {i}", i) for i in range(1000)], "doc_id long, source string, slot long"), 40).collect()
    spread = Counter(r.doc_id // 25 for r in single if r.shard == 7)
    assert len({r.shard for r in single}) == 40 and len(spread) > 10 and single[0].__fields__ == ["doc_id", "source", "shard", "slot"]
    odd = interleave(odd_docs, 40)
    assert odd.columns == [*odd_docs.columns, "shard", "slot"] and odd.count() == odd_docs.count()
    assert interleave(no_docs, 40).count() == 0
