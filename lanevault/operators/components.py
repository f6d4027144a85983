"""Connected components by randomised contraction.

In every round each node adopts the member of its closed neighbourhood with
the least random priority, and the edges are redrawn between the adopted
nodes. A constant share of the nodes disappears per round whatever the shape
of the graph, so long chains and huge stars both end after few rounds. All
steps are joins and pre-aggregated groupings: no node's links meet in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that has a link to another node.

    ``component`` is one node of the component, the same for all its members.
    Loops, repeated edges and edges with a null end add nothing; an empty
    table gives an empty result.
    """
    shared_dir(edges.sparkSession)
    links = edges.select("a", "b").where("a <> b")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(rounds)

        def ranked(node: Column, seed: int = seed) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("priority"), node.alias("node"))

        least = links.groupBy("a").agg(F.min(ranked(F.col("b"))).alias("least"))
        adopted = least.select(F.col("a").alias("node"), F.least("least", ranked(F.col("a")))["node"].alias("into")).checkpoint()
        first = adopted.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        second = adopted.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        links = (
            links.join(first, "a")
            .join(second, "b")
            .where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
            .checkpoint()
        )
        rounds.append(adopted)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = rounds.pop()
    while rounds:
        later = final.select(F.col("node").alias("into"), F.col("into").alias("last"))
        final = rounds.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    return final.select("node", F.col("into").alias("component"))


def link_keys(run_names: DataFrame) -> DataFrame:
    """``(name, key)``: the flow cell and the instrument run that each run folder's name gives."""
    ok = run_names.where(F.col("parse_error").isNull())
    by_flowcell = ok.select("name", F.concat(F.lit("f:"), F.col("flowcell_id")).alias("key"))
    by_run = ok.select("name", F.concat(F.lit("r:"), F.col("instrument"), F.lit(":"), F.col("run_number")).alias("key"))
    return by_flowcell.unionByName(by_run).distinct()


def flowcell_run_components(run_names: DataFrame) -> DataFrame:
    """Run families, linked by a shared flow cell or instrument run: ``name, family, family_size``.

    ``family`` is the smallest name of the component.
    """
    name = F.concat(F.lit("n:"), F.col("name"))
    linked = connected_components(link_keys(run_names).select(name.alias("a"), F.col("key").alias("b")))
    members = linked.where(F.col("node").startswith("n:")).select("component", F.expr("substring(node, 3)").alias("name"))
    families = members.groupBy("component").agg(F.min("name").alias("family"), F.count(F.lit(1)).alias("family_size"))
    return members.join(families, "component").select("name", "family", "family_size")
