"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.llm.frames import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each end of the ``(a, b)`` edges: the smallest id it is linked to.

    Every round takes the least label among the neighbours and then the label
    of that label, which doubles the distance covered.  Each round is written
    to the shared work folder, so a lost executor costs one round at most.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("id"), F.least("a", "m").alias("component")), "components")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        lower = stored(labels.join(near, labels.id == near.a).select(
            "id", F.least("component", "near").alias("component"), F.col("component").alias("was")), "components")
        jump = lower.select(F.col("id").alias("via"), F.col("component").alias("far"))
        fresh = stored(lower.join(jump, F.col("component") == F.col("via")).select(
            "id", F.least("component", "far").alias("component"), "was"), "components")
        labels = fresh.select("id", "component")
        if not fresh.where(F.col("component") < F.col("was")).head(1):
            return labels
