"""Connected components over links, and exact comparison of all rows within bounded blocks of a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.support import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``component``.

    ``links`` has long columns ``a`` and ``b``, in any order and with repeats.
    Large and small stars alternate: every node's larger neighbours are hung
    under its smallest one, then its smaller ones, until nothing moves.  The
    number of turns grows with the logarithm of the longest chain, and each
    turn is stored.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # The smallest neighbours are dealt out anew so that the join can split a node with very many links.
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).repartition("m")
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(least.repartition("m"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least.select("u", "m")).distinct()


def block_pairs(rows: DataFrame, group: str, key: str, most: int, members: DataFrame | None = None) -> DataFrame:
    """Copy the rows of each group to the block pairs in which they are compared with all others of the group.

    A group of n rows is cut into about n / ``most`` blocks by a hash of
    ``key``; the pair of blocks (``_lo``, ``_hi``) gets the rows of both, told
    apart by ``_block``.  So no task holds more than two blocks of a group, and
    each pair of rows meets once.  Rows arrive sorted by group and block pair.
    ``members`` has the same groups as ``rows`` where those are dear to make,
    since groups are counted first.
    """
    sizes = (rows if members is None else members).groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / most)
    sizes = sizes.where("_n > 1").select(group, blocks.alias("_blocks")).repartition("_blocks", group)
    dealt = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.col("_blocks")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    dealt = dealt.withColumn("_lo", F.least("_block", "_other")).withColumn("_hi", F.greatest("_block", "_other"))
    return dealt.drop("_other", "_blocks").repartition(group, "_lo", "_hi").sortWithinPartitions(group, "_lo", "_hi")


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for items 0 to n - 1 and links a[i] to b[i]."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
