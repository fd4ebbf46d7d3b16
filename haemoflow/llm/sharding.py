"""Shards that each hold the corpus mixture: proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked there.  The
fractional rank (rank / rows of the source) spreads every source evenly over
0 to 1, so cutting the rows in that order into equal runs gives each shard the
same mixture.  A rank over many rows is a count of earlier cells plus a row
number within one small cell, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.llm.support import stored


def _rank(rows: DataFrame, groups: list[str], cell: str, order: list[str], name: str, total: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of cells, then of ``order``; ``total`` counts the group."""
    keys = [*groups, cell]
    whole = Window.partitionBy(*groups)
    cells = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(whole.orderBy(cell).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    cells = cells.select(*keys, before.alias("_before"), F.sum("_n").over(whole).alias(total))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(cells, keys).withColumn(name, F.col("_before") + within - 1).drop("_before")


def interleave(
    docs: DataFrame, shards: int, seed: int = 7, key: str = "doc_id", source: str = "source", text: str = "text", cells: int = 4096
) -> DataFrame:
    """Deal every row to one of ``shards`` shards with the mixture of sources kept in each.

    Returns the key, ``size`` (UTF-8 bytes of the text), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, gapless from 0).  Row counts of
    shards differ by one at most.  A null source is a source of its own, a null
    text has size 0; repeated rows are placed each, in any order among
    themselves; an empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"),
        F.coalesce(F.col(source), F.lit("")).alias("_source"),
        F.col(source).isNull().alias("_unnamed"),
        F.octet_length(content).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_draw"),
    ).withColumn("_cell", F.pmod("_draw", F.lit(cells)))
    rows = _rank(rows, ["_source", "_unnamed"], "_cell", ["_draw", "_key", "text_crc32"], "_rank", "_rows")
    rows = rows.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_rows"))
    rows = stored(
        rows.select("_key", "size", "text_crc32", "_source", "_unnamed", "_draw", "_share", F.floor(F.col("_share") * cells).alias("_cell")),
        "interleave",
    ).withColumn("_all", F.lit(0))
    rows = _rank(rows, ["_all"], "_cell", ["_share", "_source", "_unnamed", "_draw", "_key", "text_crc32"], "_place", "_total")
    shard = F.expr(f"(_place * {shards}) div _total")
    # The first place of shard s is the smallest p with p * shards >= s * total.
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select(
        F.col("_key").alias(key), "size", "text_crc32", F.col("shard").cast("int"), (F.col("_place") - first).alias("slot")
    )
