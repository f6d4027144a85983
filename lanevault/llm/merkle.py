"""A manifest that proves for each row that a table holds it unchanged.

Every row is the leaf of a hash tree over its group, and the groups' roots are
the leaves of one more tree. Up to ``RUN`` neighbouring nodes share a parent.
A row's proof lists the digests beside its path to the root; with it, anyone
who knows the root can check that row alone.

Proofs are found by pointer jumping: each node first knows its parent and the
siblings passed on that step. Every self-join then replaces a node's ancestor
by the ancestor's own and strings their siblings together, so the distance
doubles until all nodes reach the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.llm.ordering import number_rows

RUN = 8
#: Levels from here on belong to the tree over the groups.
_TOP = 100
_STEP = "struct<left:string,right:string>"


def digest_of(*columns: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else as its UTF-8 length, a colon and itself."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves."""
    return reduce(Column.__add__, [(n > RUN**k).cast("int") for k in range(21)])


def _step(digests: Column, at: Column) -> Column:
    """What stands beside the node at position ``at`` (from 0) of a run."""
    left = F.array_join(F.slice(digests, F.lit(1), at), "")
    return F.struct(left.alias("left"), F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("right"))


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The next level over ``nodes(tree, place, n, node, digest)``; trees down to one node have none."""
    up = F.floor(F.col("place") / RUN).alias("up")
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "node"))).alias("members")
    runs = nodes.where("n > 1").groupBy("tree", "n", up).agg(members)
    return runs.select(
        "tree",
        F.col("up").alias("place"),
        F.ceil(F.col("n") / RUN).alias("n"),
        F.struct(F.lit(level).alias("level"), "tree", F.col("up").alias("place")).alias("node"),
        F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
        "members",
    ).checkpoint()


def _first_steps(runs: DataFrame) -> DataFrame:
    """``(node, ancestor, proof)`` from each member of a run to its parent."""
    member = runs.select(F.col("node").alias("ancestor"), F.col("members.digest").alias("digests"), F.posexplode("members").alias("at", "member"))
    return member.select("member.node", "ancestor", F.array(_step(F.col("digests"), F.col("at"))).alias("proof"))


def _jump_to_root(steps: DataFrame, root: Column, height: int) -> DataFrame:
    """``steps`` with every ancestor moved up to the root, which is at most ``height`` levels away."""
    distance = 1
    while distance < height:
        done = F.col("ancestor") == root
        # what is this far above another node is at least this high
        high = steps.where(F.col("node.level") > distance)
        onwards = high.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("proof").alias("rest"))
        jumped = steps.where(~done).join(onwards, "ancestor")
        jumped = jumped.select("node", F.col("further").alias("ancestor"), F.concat("proof", "rest").alias("proof"))
        steps = steps.where(done).union(jumped).checkpoint()
        distance *= 2
    return steps


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` with ``subroot`` (the group's root), ``root`` and ``proof``.

    ``leaves`` holds a digest in ``leaf``; leaves of a group stand in ascending
    order of ``key``, nulls first and equal keys by digest, and groups in
    ascending order of ``group``, nulls first. ``proof`` is an array of what
    stands ``left`` and ``right`` of the path on each level. The digest of a
    group with a single leaf, or of a table with a single group, is passed on as
    it is. An empty table gives an empty result. Other columns stay; those named
    like a result are replaced.
    """
    kept = [f"`{c}`" for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = leaves.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), "leaf")
    placed = number_rows(rows, "group", "key", "leaf")
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n")).checkpoint()
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("n")).first()

    # the lowest runs carry their rows along; a group's only leaf is its root
    within = placed.join(trees, placed["group"].eqNullSafe(trees["group"]))
    up = F.floor((F.col("place") - F.col("tree")) / RUN).alias("up")
    runs = within.groupBy("tree", "n", up).agg(F.sort_array(F.collect_list(F.struct("place", "leaf"))).alias("order"), F.collect_list(F.struct("place", "row")).alias("rows"))
    digests = F.col("order.leaf")
    lowest = runs.select(
        "tree",
        F.col("up").alias("place"),
        F.ceil(F.col("n") / RUN).alias("n"),
        F.struct(F.lit(1).alias("level"), "tree", F.col("up").alias("place")).alias("node"),
        F.when(F.col("n") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        _height(F.col("n")).alias("height"),
        digests.alias("digests"),
        F.col("order")[0]["place"].alias("first"),
        "rows",
    ).checkpoint()

    nodes = lowest.select("tree", "place", "n", "node", "digest")
    subroots, steps = nodes.where("n = 1"), []
    levels = sum((largest or 0) > RUN**k for k in range(21))
    for level in range(2, levels + 1):
        nodes = _parents(nodes, level)
        steps.append(_first_steps(nodes))
        subroots = subroots.union(nodes.where("n = 1").drop("members"))
    ordered = number_rows(subroots.select("tree", "node", "digest"), "tree")
    nodes = ordered.select(F.lit(-1).cast("long").alias("tree"), "place", F.lit(n_trees).cast("long").alias("n"), "node", "digest")
    above = sum(n_trees > RUN**k for k in range(21))
    for level in range(_TOP, _TOP + above):
        nodes = _parents(nodes, level)
        steps.append(_first_steps(nodes))
    top = nodes.first()  # the only node left
    root, root_node = (top.digest, top.node) if top else (None, (0, 0, 0))

    found = lowest.withColumn("rest", F.array().cast(f"array<{_STEP}>"))
    if steps:
        is_root = F.struct(F.lit(root_node[0]).alias("level"), *[F.lit(n).cast("long").alias(c) for c, n in zip(("tree", "place"), root_node[1:])])
        paths = _jump_to_root(reduce(DataFrame.union, steps), is_root, levels + above)
        found = lowest.join(paths.select("node", F.col("proof").alias("rest")), "node", "left")
    rest = F.coalesce("rest", F.array().cast(f"array<{_STEP}>"))
    each = found.select("height", "digests", "first", rest.alias("rest"), F.explode("rows").alias("member"))
    own = F.when(F.col("height") > 0, F.array(_step(F.col("digests"), (F.col("member.place") - F.col("first")).cast("int"))))
    proved = each.select("member.row", "height", F.concat(F.coalesce(own, F.array().cast(f"array<{_STEP}>")), "rest").alias("proof"))
    subroot = fold(F.col("row.leaf"), F.slice("proof", F.lit(1), F.col("height")))
    return proved.select("row.*", subroot.alias("subroot"), F.lit(root).cast("string").alias("root"), "proof")
