"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any
    number of the links ``a``, ``b`` (longs, not null).

    Every turn each node takes the smallest label around it and then the label of
    that label, so chains shorten by half. Turns are cut off from each other by
    checkpoints; only the number of changed labels reaches the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        around = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        next_label = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        labels = lower.join(next_label, "label", "left").select(
            "node", F.least("label", F.coalesce("further", "label")).alias("component"), "before").checkpoint()
        changed = labels.where("component <> before").limit(1).count()
        labels = labels.select("node", "component")
        if not changed:
            return labels
