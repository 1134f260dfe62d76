"""Connected components of the quote-pair graph.

Nodes are coin symbols and quote currencies; every (Crypto, Currency) pair is an
undirected edge.  Components are found by minimum-label propagation with
pointer jumping: each round a node takes the smallest label among itself and its
neighbours, then the label of its label.  Each round is a join and a grouped
minimum; rounds stop when no label changes, after about log(diameter) rounds on
these star-like graphs.  Labels are written to the shared folder every round so
lineage stays short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsight.sources.sinks import materialize


def quote_edges(history: DataFrame) -> DataFrame:
    """Distinct undirected edges (src, dst) in both directions, no self loops."""
    pairs = history.select(F.col("Crypto").alias("src"), F.col("Currency").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds both directions of every edge; ``nodes`` has column ``node``.
    """
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "labels")
    while True:
        from_neighbours = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("cand"))
        )
        stepped = labels.join(from_neighbours, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        jumped = materialize(
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left")
            .select(F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")),
            "labels",
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


def quote_pair_components(history: DataFrame) -> DataFrame:
    """Every node with its component's smallest node and the component's size."""
    nodes = (
        history.select(F.col("Crypto").alias("node"))
        .unionByName(history.select(F.col("Currency").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = connected_components(materialize(quote_edges(history), "edges"), nodes)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
