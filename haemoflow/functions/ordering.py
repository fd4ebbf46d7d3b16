"""Positions in a total order without funnelling the table through one task.

``Window.orderBy(...)`` without a partition key sorts everything in a
single task.  Here the table is range-partitioned on the order keys and
sorted within each partition; each partition counts its rows (one small
row per partition), the running total of those counts gives each
partition's offset, and a row's position is its offset plus its index
within the partition.  The order must be total (end it with a unique key).

The range-partitioned, numbered rows are written once with a reliable
``checkpoint`` (under ``spark.checkpoint.dir``): range bounds are sampled
per evaluation, so the counting branch and the numbering branch must read
the same materialised partitions.  This also cuts the lineage, so a lost
executor does not re-run the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place in ``order`` over the whole table."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftrightunsigned("_mid", _ROW_BITS))
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    # One row per range partition: bounded by the partition count.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1)
        .drop("_mid", "_pid", "_off")
    )


def position_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """1-based position inside each group, robust to a group holding much of the table.

    A hot group spreads over several range partitions instead of one
    window task; the group's first global position is a per-group minimum
    (partial aggregate) joined back, which adaptive execution may split
    when one group dominates.
    """
    keyed = global_position(df, [F.col(g).asc_nulls_first() for g in groups] + list(order), "_gpos")
    starts = keyed.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
    starts = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_start")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    return (
        keyed.join(starts, cond)
        .withColumn(name, F.col("_gpos") - F.col("_start") + 1)
        .drop("_gpos", "_start", *[f"_g{i}" for i in range(len(groups))])
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` is planned as a per-partition top-k and a merge of
    at most k rows per partition; the window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running_totals(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], value: str, total: str, position: str, whole: str
) -> DataFrame:
    """Running sums of ``value`` within each group, robust to a group holding much of the table.

    Adds ``total`` (the sum up to and with the row), ``position`` (from 1) and
    ``whole`` (the group's sum).  The table is range-partitioned by group and
    order and each range is summed by itself.  A range goes on with at most
    one group of the range before, so the sums carried over are no more than
    the ranges.
    """
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
    tagged = tagged.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.shiftrightunsigned("_mid", _ROW_BITS))
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)

    parts = tagged.groupBy(*groups, "_pid").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    by_range = Window.partitionBy(*groups).orderBy("_pid")
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_pid").alias("_p"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_passed"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias(whole), F.count("*").over(Window.partitionBy(*groups)).alias("_ranges"),
    )
    inner = Window.partitionBy("_pid", *groups).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = tagged.withColumn("_own", F.sum(value).over(inner)).withColumn("_at", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy("_mid")))
    rows = rows.withColumn("_own_sum", F.sum(value).over(Window.partitionBy("_pid", *groups)))
    same = [F.col("_pid") == F.col("_p")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    rows = rows.join(F.broadcast(parts.where("_ranges > 1")), same, "left")
    return rows.select(
        *df.columns,
        (F.coalesce("_carried", F.lit(0)) + F.col("_own")).alias(total),
        (F.coalesce("_passed", F.lit(0)) + F.col("_at")).alias(position),
        F.coalesce(whole, "_own_sum").alias(whole),
    )
