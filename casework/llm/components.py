"""Connected components of a link table, distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.sources import storage


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, label) for every node of the links ``(a, b)``: the smallest node it can reach.

    Each pass takes the smallest label among a node's neighbours and then the label's own label,
    which halves long chains. Labels are written under ``folder`` after every pass, so a lost
    executor costs one pass at most.
    """
    spark = links.sparkSession
    both = storage.write_snapshot(
        links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), f"{folder}/links")
    labels = storage.write_snapshot(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("low"))
        # The label is a node too, and may have found a smaller label itself.
        up = labels.select(F.col("node").alias("low"), F.col("label").alias("up"))
        after = lower.join(up, "low").select("node", F.least("low", "up").alias("label"),
                                             (F.least("low", "up") < F.col("label")).alias("moved"))
        after = storage.write_snapshot(after, f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}").select("node", "label")
        if after.filter("moved").isEmpty():
            return labels
