"""Connected components of a link table, as DataFrame joins on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.store import Tables


def components(links: DataFrame, tables: Tables) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); the smallest node names a component.

    Every pass gives a node the smallest label among its neighbours and then
    the label of that label, so chains shrink by more than half each time.
    Labels stay in Spark; each pass is written to ``tables``.
    """
    both = tables.stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct(), "links")
    labels = tables.stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        step = tables.stored(lower.join(target, "low", "left")
                      .select("node", F.least("low", "beyond").alias("component"),
                              (F.least("low", "beyond") < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
