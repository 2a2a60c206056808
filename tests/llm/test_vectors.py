"""Vector searches against brute force, on small made-up tables with odd rows."""

import numpy as np
import pytest

from strideline.llm import topk
from strideline.llm.neighbours import fit_index, nearest_neighbours
from strideline.llm.topk import exact_top_k
from strideline.llm.vectors import usable_vectors

ODD = [(9000, None), (9001, []), (9002, [1.0, None] + [0.0] * 14), (9003, [float("nan")] + [0.0] * 15), (9004, [1.0] * 3), (None, [1.0] * 16), (9005, [float("inf")] * 16)]


def vectors(spark, rows):
    return usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")


def table(count, copies=0, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 16))
    points = centres[rng.integers(0, 12, count)] + 0.4 * rng.standard_normal((count, 16))
    points[:copies] = points[0]
    return points


def test_unusable_vectors_take_no_part(spark):
    rows = [*ODD, (1, [0.5] * 16), (1, [0.5] * 16), (2, [0.0] * 16)]
    assert sorted(r.id for r in vectors(spark, rows).collect()) == [1, 2]
    empty = vectors(spark, [])
    assert exact_top_k(empty.selectExpr("id", "cast(vector as array<long>) vector"), empty, 3).count() == 0
    assert nearest_neighbours(empty, empty, 3, fit_index(empty)).count() == 0


@pytest.mark.parametrize("at_once", [250, 2**21])
def test_exact_search_with_ties_and_small_blocks(spark, monkeypatch, at_once):
    monkeypatch.setattr(topk, "_SCORES_AT_ONCE", at_once)
    points = np.floor(table(700, copies=250) * 20).astype(int)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<long>")
    found = exact_top_k(frame, frame.where("id % 50 = 0"), 10, block_rows=90, block_queries=4).collect()
    expected = []
    for q in range(0, 700, 50):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_exact_search_returns_all_of_a_small_table(spark):
    frame = spark.createDataFrame([(i, [i, -i]) for i in range(4)], "id long, vector array<long>")
    assert exact_top_k(frame, frame, 10).count() == 12


def test_exact_search_gathers_no_blocks_on_the_driver(spark):
    frame = spark.createDataFrame([(i, [i, -i]) for i in range(60)], "id long, vector array<long>")
    found = exact_top_k(frame, frame.where("id % 5 = 0"), 3, block_rows=10, block_queries=4)
    assert found.count() == 36
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_neighbours_reach_the_recall(spark):
    points = table(3000, copies=900)
    frame = vectors(spark, [*ODD, (8000, [0.0] * 16), *((i, p.tolist()) for i, p in enumerate(points))])
    found = nearest_neighbours(frame, frame.where("id % 50 = 0"), 5, fit_index(frame), list_rows=300, list_queries=7).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.id]) < 1e-12 for r in own)
        hits += sum(r.score >= np.sort(scores)[-5] - 1e-12 for r in own)
        if q and q < 900:
            assert [r.id for r in own] == [0, 1, 2, 3, 4]  # equal scores: smallest ids
    assert hits >= 0.9 * 5 * 60
