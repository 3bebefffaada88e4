"""Relist chains: stored listings that are the same home, found transitively.

Two listings are linked when they share an address key (postcode plus the
trimmed, lower-cased title, when the title is not empty) or a slug key (the
url without its last two ``/`` pieces).  Homes are the connected groups.

The groups are found by minimum-label propagation on the bipartite graph of
listings and keys.  Each round is two map-side combined ``min`` aggregations
and three equi-joins (the last one a pointer-jumping step); rounds repeat
until no label changes, in about log2 of the longest chain.  Every round's labels are written to
the checkpoint folder, so lineage stays short and a lost executor only
recomputes one round.  Keys held by a single listing are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.session import checkpoint_root


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def listing_keys(listings: DataFrame) -> DataFrame:
    """``(funda_id, key)`` edges for the address and slug keys."""
    title = F.lower(_strip(F.col("title")))
    address = F.when((title != "") & F.col("postcode").isNotNull(),
                     F.concat(F.lit("a|"), F.col("postcode"), F.lit("|"), title))
    parts = F.split(F.col("url"), "/")
    slug = F.when(F.size(parts) >= 2,
                  F.concat(F.lit("u|"), F.array_join(F.slice(parts, 1, F.size(parts) - 2), "/")))
    keyed = listings.select("funda_id", F.array(address, slug).alias("keys"))
    edges = keyed.select("funda_id", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    return edges.distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(funda_id, label)``: the least funda_id reachable through shared keys."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    edges = edges.join(shared.select("key"), "key", "left_semi").checkpoint()
    labels = edges.select("funda_id", F.col("funda_id").alias("label")).distinct().checkpoint()
    while True:
        key_min = edges.join(labels, "funda_id").groupBy("key").agg(F.min("label").alias("kl"))
        spread_labels = edges.join(key_min, "key").groupBy("funda_id").agg(F.min("kl").alias("label"))
        # Pointer jumping: a label is itself a listing in the same group, so
        # taking its label too halves the distance still to travel; long
        # chains settle in logarithmically many rounds.
        jumped = spread_labels.alias("a").join(
            spread_labels.alias("b"), F.col("a.label") == F.col("b.funda_id"), "left")
        fresh = jumped.select(
            F.col("a.funda_id").alias("funda_id"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        ).checkpoint()
        changed = fresh.alias("n").join(labels.alias("o"), "funda_id") \
            .where(F.col("n.label") < F.col("o.label")).limit(1).count()
        labels = fresh
        if changed == 0:
            return labels


def relist_chains(listings: DataFrame) -> DataFrame:
    """One row per listing in a home of two or more listings."""
    labels = connected_labels(listing_keys(listings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_listings"))
    return labels.join(sizes, "label").where(F.col("n_listings") >= 2).select(
        "funda_id", F.col("label").alias("home_id"), "n_listings")
