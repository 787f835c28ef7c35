"""Connected components of an undirected graph held as DataFrames.

Every node starts labelled with itself. Each round (1) finds the smallest label
among a node's neighbours, (2) offers it to the node and to the node that its
label names, and (3) short-cuts: a node adopts the label of its label. As whole
trees of labels hook onto smaller ones, long chains settle in a number of rounds
that grows with their logarithm. When no label changes, every node carries the
smallest node of its component.

Labels are checkpointed to the shared checkpoint folder every round, which
cuts the plan's lineage (it would otherwise grow with every round) and lets
a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicard.sinks.workspace import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction; both ends must be nodes). Returns ``id``, ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    undirected = (edges.select("src", "dst")
                  .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .where(F.col("src") != F.col("dst")).distinct()).checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("label")).distinct()
    while True:
        nearest = (undirected.join(labels.withColumnRenamed("id", "dst"), "dst")
                   .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("offer")))
        hooks = labels.join(nearest, "id").where(F.col("offer") < F.col("label"))
        offers = (hooks.select("id", "offer")
                  .unionByName(hooks.select(F.col("label").alias("id"), "offer"))
                  .groupBy("id").agg(F.min("offer").alias("offer")))
        step = (labels.join(offers, "id", "left")
                .select("id", F.col("label").alias("old"),
                        F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (step.join(hop, "label", "left")
                  .select("id", F.least("label", F.coalesce("label_of_label", "label"))
                          .alias("label"), "old")
                  .withColumn("changed", F.col("label") != F.col("old"))).checkpoint(eager=True)
        # The round's own output says whether any label moved: reading it
        # from the checkpoint costs no further join.
        labels = jumped.select("id", "label")
        if jumped.where(F.col("changed")).isEmpty():
            return labels.withColumnRenamed("label", "component")
