"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.stages import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Every pass gives each node the smallest label among its neighbours and then the label of that
    label, which halves the distance to go, so long chains also end after a logarithmic number of
    passes. Labels are stored between passes: joins read stored tables on both sides, so adaptive
    execution can split a node with very many links.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = stored(both, "components")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "components")
    while True:
        offered = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("offered"))
        nearer = labels.join(offered, labels.node == offered.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offered").alias("label")
        )
        nearer = stored(nearer, "components")
        heads = nearer.select(F.col("node").alias("head"), F.col("label").alias("next"))
        jumped = nearer.join(heads, nearer.label == heads["head"]).select("node", "old", F.col("next").alias("label"))
        jumped = stored(jumped, "components")
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
