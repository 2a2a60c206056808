"""A Merkle tree over all rows of a table, with a proof for every row found by pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.frames import materialize, numbered

#: Children of a node.
ARITY = 3

#: A node's id is its level times LEVEL plus its place in the level. The tree over the sources starts at level TOP.
LEVEL, TOP = 2**56, 64

PROOF = "array<struct<before: binary, after: binary>>"


def hashed(*parts: Column) -> Column:
    """SHA-256 of the joined strings, as bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def text_of(digest: Column) -> Column:
    """A digest as lower-case hex text, the form in which it is hashed again."""
    return F.lower(F.hex(digest))


def field(value: Column) -> Column:
    """A field as hashed in a leaf: its length in bytes, a colon and its text; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row with these fields."""
    return hashed(*map(field, columns))


def _grow(nodes: DataFrame, level: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree, id, place, digest``, and ``left``, the number of nodes in the tree, at most ``most``).

    Returns for each level the links from its nodes (``id``) to their parents
    (``up``), with the digests around each node in its run, and the top node of
    every tree.
    """
    links, tops = [], nodes.where("left = 1")
    while most > 1:
        most, level = -(-most // ARITY), level + 1
        run = F.array_sort(F.collect_list(F.struct("place", "id", "digest")))
        groups = nodes.where("left > 1").groupBy("tree", F.expr(f"place div {ARITY}").alias("parent"), F.expr(f"(left + {ARITY - 1}) div {ARITY}").alias("left"))
        runs = groups.agg(run.alias("run")).withColumn("digest", hashed(_joined("run")))
        runs = materialize(runs.select("tree", (F.lit(level * LEVEL) + F.col("tree") + F.col("parent")).alias("id"), F.col("parent").alias("place"), "digest", "left", "run"))
        child = runs.select(F.col("id").alias("up"), "run", F.explode("run").alias("child"))
        side = lambda holds: F.unhex(_joined(F.filter("run", holds)))
        step = F.struct(side(lambda n: n["place"] < F.col("child.place")).alias("before"), side(lambda n: n["place"] > F.col("child.place")).alias("after"))
        links.append(child.select("child.id", "up", F.array(step).alias("proof")))
        nodes = runs.drop("run")
        tops = tops.union(nodes.where("left = 1"))
    return links, tops


def _joined(run: Column | str) -> Column:
    """The digests of a run as one text."""
    return F.array_join(F.transform(run, lambda n: text_of(n["digest"])), "")


def _jump(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Each node's pointer moved on to where the node that it points to points, and the proof lengthened by that node's."""
    further = ancestors.select(F.col("id").alias("of"), F.col("up").alias("next_up"), F.col("proof").alias("next_proof"))
    moved = nodes.join(further, F.col("up") == F.col("of"), "left")
    proof = F.when(F.col("of").isNull(), F.col("proof")).otherwise(F.concat("proof", "next_proof"))
    return moved.withColumns({"proof": proof, "up": F.col("next_up")}).drop("of", "next_up", "next_proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda d, step: hashed(text_of(step["before"]), text_of(d), text_of(step["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(text_of(step["before"]), text_of(step["after"]))), "")


def manifest(docs: DataFrame, fields: list[str], group_col: str = "source", id_col: str = "doc_id", **kept: Column) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` of every row, and the columns ``kept``. Digests are bytes.

    A leaf is the digest of the row's ``fields``. In each group the leaves stand
    by rising id (NULL first, equal ids by digest). Runs of three nodes, the last
    maybe shorter, become the hash of their digests until one is left, the
    group's ``subroot``. The subroots, by group (NULL first), become the ``root``
    in the same way.

    ``proof`` has for each level the digests ``before`` and ``after`` the leaf's
    ancestor in its run; ``folded`` recomputes the root from it. Every node
    starts with a pointer to its parent and the proof up to there. A join of the
    nodes with themselves doubles the distance of all pointers, so log(depth)
    joins bring every leaf to the root. At distance d, at most 3 ** d leaves point
    to a node and the nodes pointed to are that much fewer: joins on crowded
    nodes have a small side.

    An empty table gives an empty result.
    """
    own = {"doc_id": F.col(id_col), "source": F.col(group_col), "leaf": leaf_digest([F.col(c) for c in fields])}
    leaves = docs.select(*[c.alias(name) for name, c in own.items()], F.struct(F.lit(0), *[c.alias(name) for name, c in kept.items()]).alias("kept"))
    leaves = numbered(materialize(leaves), ["source", "doc_id", "leaf"], "at")  # texts are read and hashed once
    sources = leaves.groupBy(F.col("source").alias("of_source")).agg(F.min("at").alias("tree"), F.count("*").alias("left"))
    leaves = materialize(leaves.join(materialize(sources), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"))

    nodes = leaves.select("tree", F.col("at").alias("id"), (F.col("at") - F.col("tree")).alias("place"), F.col("leaf").alias("digest"), "left")
    links, subroots = _grow(nodes, 0, nodes.agg(F.max("left")).first()[0] or 0)
    subroots = materialize(subroots.select("tree", "id", "digest"))
    count = subroots.count()
    top = numbered(subroots, ["tree"], "at").select(F.lit(0).cast("long").alias("tree"), "id", F.col("at").alias("place"), "digest", F.lit(count).alias("left"))
    top_links, root = _grow(top, TOP, count)
    links += top_links

    root = root.select("digest").first()

    out = leaves.join(subroots.select(F.col("tree").alias("of_tree"), F.col("digest").alias("subroot")), F.col("tree") == F.col("of_tree"))
    out = out.withColumn("root", F.lit(bytes(root[0]) if root else None).cast("binary"))
    if not links:
        return out.select("doc_id", "leaf", "subroot", "root", F.array().cast(PROOF).alias("proof"), *[f"kept.{name}" for name in kept])
    every = reduce(DataFrame.union, links)
    inner = materialize(every.where(F.col("id") >= LEVEL))
    out = out.join(every.where(F.col("id") < LEVEL), F.col("at") == F.col("id"), "left").drop("id")
    rounds = (len(links) - 1).bit_length()
    for jump in range(1, rounds + 1):
        out = _jump(out, inner)
        if jump < rounds:  # what the leaves point to by then is at least so many levels up
            inner = materialize(_jump(inner.where(F.col("id") >= 2**jump * LEVEL), inner))
    return out.select("doc_id", "leaf", "subroot", "root", "proof", *[f"kept.{name}" for name in kept])
