"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``links`` (a, b) reaches.

    Each round gives a node the smallest label among its neighbours and then that
    label's own label, so the distance covered doubles. Labels are stored between rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        closer = stored(
            labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")),
            "labels",
        )
        ahead = closer.select(F.col("node").alias("via"), F.col("component").alias("further"))
        following = stored(
            closer.join(ahead, closer["component"] == ahead["via"]).select("node", "old", F.least("component", "further").alias("component")),
            "labels",
        )
        labels = following.select("node", "component")
        if following.filter("old != component").isEmpty():
            return labels
