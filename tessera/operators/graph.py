"""Connected components by contraction, computed with DataFrames.

In every round each node picks the first node among itself and its
neighbours, and all nodes that picked the same one melt into it. The list of
links shrinks with every round, so the later rounds cost little. What
"first" means alternates: by value, which folds stars around their smallest
node at once, and by hash, which shortens long chains whatever the order of
their values. Once no link is left, the choices of all rounds are followed
back to the original nodes.

The driver only learns whether links are left. Each round is cut off with a
reliable checkpoint, so plans stay short and lost executors cost no rerun of
earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for each node of ``links``.

    ``component`` is the smallest node that can be reached. Links may be
    repeated, reversed or loops; a link with a null end joins nothing, and
    its other end is a node all the same.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).where("node IS NOT NULL").distinct()
    both = ends.where("u <> v").select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
    pairs = reliable_checkpoint(both.select("e.u", "e.v").distinct())
    choices = []
    while not pairs.isEmpty():
        place = F.xxhash64(F.lit(len(choices)), F.col("v")) if len(choices) % 2 else F.lit(0)
        own = F.xxhash64(F.lit(len(choices)), F.col("u")) if len(choices) % 2 else F.lit(0)
        chosen = reliable_checkpoint(pairs.groupBy("u").agg(F.min(F.struct(place.alias("at"), F.col("v").alias("v"))).alias("m"))
                                     .select("u", F.least("m", F.struct(own.alias("at"), F.col("u").alias("v")))["v"].alias("to")))
        choices.append(chosen)
        moved = pairs.join(chosen, "u").select(F.col("to").alias("x"), "v") \
            .join(chosen.withColumnRenamed("u", "v"), "v").select(F.col("x").alias("u"), F.col("to").alias("v"))
        pairs = reliable_checkpoint(moved.where("u <> v").distinct())
    if not choices:
        return nodes.select("node", F.col("node").alias("component"))
    found = choices.pop()
    while choices:
        later = found.select(F.col("u").alias("to"), F.col("to").alias("end"))
        found = choices.pop().join(later, "to", "left").select("u", F.coalesce("end", "to").alias("to"))
    found = reliable_checkpoint(found)
    smallest = found.groupBy("to").agg(F.min("u").alias("component"))
    labels = found.join(smallest, "to").select(F.col("u").alias("node"), "component")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(nodes: DataFrame, edges: DataFrame, node: str = "name", link: str = "key",
                         label: str = "cluster") -> DataFrame:
    """``node, label`` for every row of ``nodes`` (one column, distinct values).

    ``edges`` holds ``node, link`` pairs, such as a name and one of its phone
    numbers; nodes that share a link belong together, and ``label`` is the
    smallest of them. Every link ties its nodes to the smallest one, so a
    link that very many nodes share adds one row for each, not one for each
    pair.
    """
    edges = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull())
    smallest = edges.groupBy(link).agg(F.min(node).alias("_hub"))
    ties = edges.join(smallest, link).where(F.col(node) != F.col("_hub"))
    found = components(ties, node, "_hub").select(F.col("node").alias(node), F.col("component").alias(label))
    return nodes.select(node).join(found, node, "left").select(node, F.coalesce(F.col(label), F.col(node)).alias(label))
