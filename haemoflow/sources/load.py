"""Bulk load and snapshot export of the twelve operational tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.sources.schemas import KEYS, TABLES, schema
from haemoflow.sources.tables import read_table

# Fact tables of a snapshot and the date or UTC timestamp that gives each row's month.
MONTH_OF = {
    "donation": "donation_date",
    "blood_request": "request_date",
    "request_fulfillment": "fulfilled_at",
    "invoice": "issued_date",
    "appointment": "scheduled_date",
    "donation_camp": "camp_date",
    "audit_log": "created_at",
}


def load_tables(spark: SparkSession, base: str, out: str, tables=TABLES) -> DataFrame:
    """Write each table typed and without exact repeated rows; return counts per table.

    ``distinct`` is a hash aggregate on all columns, so repeats collapse map-side.
    Rows are sorted by key within each output partition, so a rerun on the
    same input writes the same rows.  The counts are read back from the
    written folder, not assumed.
    """
    def write(name: str) -> None:
        src = read_table(spark, base, name)
        src.distinct().sortWithinPartitions(KEYS[name]).write.mode("overwrite").parquet(f"{out}/{name}")

    _in_parallel(write, tables)
    counts = []
    for name in tables:
        src = read_table(spark, base, name)
        written = spark.read.schema(schema(name)).parquet(f"{out}/{name}")
        counts.append(
            src.agg(F.count(F.lit(1)).alias("rows_read"))
            .crossJoin(written.agg(F.count(F.lit(1)).alias("rows_written")))
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_written",
                    (F.col("rows_read") - F.col("rows_written")).alias("repeats_dropped"))
        )
    return reduce(DataFrame.unionByName, counts)


def _in_parallel(fn, names, threads: int = 6) -> None:
    """Submit one write job per table from a few driver threads, so small
    tables do not leave the cluster idle while they run one after another."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(fn, n) for n in names]:
            f.result()


def month_label(name: str):
    c = MONTH_OF[name]
    return F.date_format(F.col(c), "yyyy-MM")


def export_snapshot(spark: SparkSession, base: str, out: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write every table under ``out``; facts partitioned by month. Returns the manifest.

    Partitioned writes need no shuffle: each task writes its rows into the
    month folders it holds, with file size capped by a row count.  The
    manifest counts rows per table and month from the written folder.
    """
    def write(name: str) -> None:
        df = read_table(spark, base, name)
        target = f"{out}/{name}"
        if name in MONTH_OF:
            (df.withColumn("month", month_label(name)).sortWithinPartitions("month")
             .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
             .partitionBy("month").parquet(target))
        else:
            df.write.mode("overwrite").parquet(target)

    _in_parallel(write, TABLES)
    manifests = []
    for name in TABLES:
        target = f"{out}/{name}"
        if name in MONTH_OF:
            back = spark.read.parquet(target)
            manifests.append(back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(name).alias("table_name"), F.col("month").cast("string"), "rows"))
        else:
            back = spark.read.schema(schema(name)).parquet(target)
            manifests.append(back.agg(F.count(F.lit(1)).alias("rows"))
                             .select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("month"), "rows"))
    return reduce(DataFrame.unionByName, manifests).select("table_name", "month", F.col("rows").cast("long"))


def read_snapshot(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of a snapshot with its declared columns (the month folder column dropped)."""
    df = spark.read.parquet(f"{out}/{name}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema(name).fields])
