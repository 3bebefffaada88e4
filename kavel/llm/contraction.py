"""Sums over all subtrees of a tree, by parallel tree contraction.

Each round takes two steps.  Raking removes all leaves, which add what they
hold to their parents.  Compressing removes nodes of unary chains: the only
child of such a node moves up to the node's parent and from then on reports for
both.  A chain halves with each round and a bushy tree loses its leaves, so even
a path of a million nodes takes some twenty rounds.  Removed chain nodes then
get their sums in the opposite order, each from the child it had last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.llm.frames import stored


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the subtree of every node.

    ``nodes`` has ``node``, ``parent`` (null at a root), ``depth`` (more than
    that of the parent), ``n_children`` and the ``values`` as longs.  Nodes may
    be of any type that can be compared.  Every round is written to the shared
    work folder.
    """
    up = [f"up_{v}" for v in values]  # what a node reports to its parent besides its own sum
    alive = stored(nodes.select("node", "parent", "depth", "n_children", *values,
                                *(F.lit(0).cast("long").alias(u) for u in up)), "tree_nodes")
    bits = max(1, (alive.agg(F.max("depth")).first()[0] or 0).bit_length())
    leaf = F.col("n_children") == 0
    raked, spliced = [alive.where(leaf).select("node", *values)], []
    while not alive.where(~leaf).isEmpty():
        given = alive.where(leaf & F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_raked"), *(F.sum(F.col(v) + F.col(u)).alias(f"given_{v}") for v, u in zip(values, up)))
        rest = alive.where(~leaf).join(given, "node", "left").select(
            "node", "parent", "depth", (F.col("n_children") - F.coalesce("n_raked", F.lit(0))).alias("n_children"),
            *(_plus(v, f"given_{v}").alias(v) for v in values), *up)
        # Each bit of the depth in turn tells which chain nodes go, so that neighbours seldom go together.
        chosen = _chain_nodes(rest, values, up, F.shiftright("depth", len(spliced) % bits).bitwiseAND(1) == 1)
        spliced.append(chosen.select("node", "child", *(F.col(f"add_{v}").alias(v) for v in values)))
        gone = chosen.select(F.col("node").alias("gone"))
        moved = chosen.select(F.col("child").alias("node"), F.col("parent").alias("new_parent"),
                              *(f"report_{v}" for v in values))
        alive = stored(rest.join(gone, rest["node"] == gone["gone"], "left_anti").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "n_children", *values,
            *(_plus(u, f"report_{v}").alias(u) for v, u in zip(values, up))), "tree_nodes")
        raked.append(alive.where(leaf).select("node", *values))
    known = [raked.pop()]
    while spliced:
        chain = spliced.pop()
        below = reduce(DataFrame.union, known).select(F.col("node").alias("child"),
                                                      *(F.col(v).alias(f"below_{v}") for v in values))
        known += [stored(chain.join(below, "child").select("node", *(_plus(v, f"below_{v}").alias(v) for v in values)),
                         "chain_sums"), raked.pop()]
    return reduce(DataFrame.union, known)


def _plus(a: str, b: str) -> Column:
    return F.col(a) + F.coalesce(b, F.lit(0))


def _chain_nodes(rest: DataFrame, values: list[str], up: list[str], turn: Column) -> DataFrame:
    """The nodes with one child to remove now: those whose ``turn`` it is while it isn't that of the child."""
    chain = rest.where((F.col("n_children") == 1) & F.col("parent").isNotNull() & turn)
    below = rest.where(~(turn & (F.col("n_children") == 1))).select(
        F.col("node").alias("child"), F.col("parent").alias("node"), *(F.col(u).alias(f"child_{u}") for u in up))
    return stored(chain.join(below, "node").select(
        "node", "parent", "child", *((F.col(v) + F.col(f"child_{u}")).alias(f"add_{v}") for v, u in zip(values, up)),
        *((F.col(v) + F.col(u)).alias(f"report_{v}") for v, u in zip(values, up))), "chain_nodes")
