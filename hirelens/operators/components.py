"""Connected components of ids linked through shared keys.

The graph is given as memberships (id, key): two ids are linked when they
share a key. Labels start as the id itself and repeatedly take the least
label among everything reachable in one step (id -> key -> id), followed by
pointer jumping (an id adopts its label's label), which halves the
remaining distance each round. Every step is a grouped ``min`` with
partial aggregation or an equi-join, so a key shared by a third of all
rows is reduced inside each task before it is shuffled.

Each round's labels are checkpointed to the session's checkpoint folder,
which cuts the lineage and lets a lost executor recompute from the last
round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpoint_dir


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the least node of its group.

    ``memberships`` holds (node, key) pairs; a node with no key is its own
    component if it appears with a NULL key. Runs until no label changes.
    """
    spark = memberships.sparkSession
    checkpoint_dir(spark)
    edges = (
        memberships.select(F.col(node).alias("n"), F.col(key).alias("k"))
        .where(F.col("n").isNotNull())
        .distinct()
        .checkpoint()
    )
    linked = edges.where(F.col("k").isNotNull())
    labels = edges.select("n").distinct().select("n", F.col("n").alias("c")).checkpoint()

    while True:
        # least label seen by every key, then by every node through its keys
        # (cut here, so that both sides of the next join are plain shuffles, whose hot keys Spark can split)
        per_key = linked.join(labels, "n").groupBy("k").agg(F.min("c").alias("kc")).checkpoint()
        reached = linked.join(per_key, "k").groupBy("n").agg(F.min("kc").alias("rc"))
        stepped = labels.join(reached, "n", "left").select(
            "n", F.least("c", F.coalesce("rc", "c")).alias("c")
        )
        # pointer jumping: adopt the label of the node named by the label
        jumps = stepped.select(F.col("n").alias("c"), F.col("c").alias("cc"))
        jumped = stepped.join(jumps, "c", "left").select("n", F.least("c", F.coalesce("cc", "c")).alias("c"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("c", "old"), "n").where(F.col("c") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
