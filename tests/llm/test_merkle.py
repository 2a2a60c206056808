"""Merkle proofs against a tree built node by node. All texts are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strideline.llm.merkle import folded, leaf_digest, manifest, siblings, text_of

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The top of a tree over ``nodes`` (digest, proofs of the leaves below); each level adds its siblings to the proofs."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j, (_, proofs) in enumerate(run):
                for proof in proofs:
                    proof.extend(d for k, (d, _) in enumerate(run) if k != j)
            above.append((digest(*[d for d, _ in run]), [p for _, proofs in run for p in proofs]))
        nodes = above
    return nodes[0]


def brute(rows):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, digest(*[part(r[f]) for f in FIELDS])))
    tops, found = [], []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [(leaf, [[]]) for *_, leaf in sorted(groups[source])]
        tops.append(grow(leaves))
        found += [(doc_id if named else None, leaf, tops[-1][0], proofs[0]) for (named, doc_id, leaf), (_, proofs) in zip(sorted(groups[source]), leaves)]
    root = grow(tops)[0]
    return sorted(((doc_id, leaf, subroot, root, "".join(proof)) for doc_id, leaf, subroot, proof in found), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 1, None: 1}, {"a": 82, "É": 9, "b": 1, None: 10, "c": 27, "d": 4, "": 28}, {str(i): i % 4 for i in range(40)}])
def test_proofs_equal_a_tree_built_node_by_node(spark, sizes):
    rows = [(i, s, f"text {i}\nof {s}") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    if len(rows) > 9:
        rows += [rows[3], (rows[3][0], rows[3][1], "other text"), (None, "a", None), (None, "a", ""), (-5, "a", "é\U0001F600")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    altered = leaf_digest([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    found = manifest(docs, FIELDS, altered=altered)
    fold = lambda leaf: text_of(folded(F.col(leaf), F.col("proof")))
    found = found.select("doc_id", *[text_of(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], siblings(F.col("proof")).alias("siblings"), fold("leaf").alias("kept"), fold("altered").alias("changed"), "altered")
    found = found.collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == brute(docs.collect())
    assert all(r.kept == r.root for r in found)
    assert all((r.changed == r.root) == (r.leaf == bytes(r.altered).hex()) for r in found)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    fields = odd_docs.columns
    assert len({r.root for r in manifest(odd_docs, fields).collect()}) == 1
    assert manifest(odd_docs, fields).count() == odd_docs.count() and manifest(no_docs, fields).count() == 0
