"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import hot_keys, look_up


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (src, dst): the label is the smallest node that can be
    reached. Links of a node with itself and repeated links do no harm; no links give no rows.

    In each round a node takes the smallest of its own label, its neighbours' labels, the label of the node
    that it is labelled with, and what the nodes labelled with it have found beside them. The last two
    let whole groups join at once, so rounds grow with the logarithm of a chain's length, not with the
    length. They end when no label changes.
    A label that many nodes share, or a node with very many links, is never gathered in one task.
    Each round is stored, so the session needs a checkpoint folder."""
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = links.select("src", "dst").unionByName(back).filter("src != dst").distinct().checkpoint()
    busy = hot_keys(both, "dst")
    labels = both.groupBy("src").agg(F.min("dst").alias("least")).select(
        F.col("src").alias("node"), F.least("src", "least").alias("label")).checkpoint()
    while True:
        beside = look_up(both, labels.select(F.col("node").alias("dst"), "label"), "dst", busy)
        beside = beside.groupBy(F.col("src").alias("node")).agg(F.min("label").alias("beside"))
        beyond = labels.select(F.col("node").alias("label"), F.col("label").alias("beyond"))
        seen = look_up(labels, beyond, "label", hot_keys(labels, "label")).join(beside, "node")
        told = seen.groupBy(F.col("label").alias("node")).agg(F.min("beside").alias("told"))
        least = F.least("label", "beside", "beyond", "told")  # skips nulls
        moved = seen.join(told, "node", "left").select("node", least.alias("label"), (least < F.col("label")).alias("moved")).checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("moved").isEmpty():
            return labels
