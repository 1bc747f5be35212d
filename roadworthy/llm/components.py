"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): each component is named by its smallest node.

    Every round gives each node the smallest label among its neighbours, then the label
    of its label, so that labels travel twice as far with every round. A node linked to a
    third of all others is joined like any large key and its labels are pre-aggregated.
    Tables with a row per node are merged, not broadcast: Spark's driver would hold one for every join.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = edges.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard.hint("merge"), F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")
        )
        known = labels.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        moved = stored(
            nearer.join(known.hint("merge"), F.col("component") == F.col("_node"), "left").select(
                "node", "before", F.least("component", F.coalesce("_component", "component")).alias("component")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
