"""Spreading small inputs over the cluster before costly per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Decoding a message or reading a page costs far more than moving it, so a
    small input that arrives as one or two file splits is spread before that
    work; an input that already has enough partitions (any large table) is
    left as it is, and so is a stream.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
