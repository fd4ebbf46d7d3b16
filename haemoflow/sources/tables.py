"""Typed scans of the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haemoflow.sources.schemas import DDL, FEEDS, KEYS, schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema; nothing is inferred.

    ``base`` is a folder holding ``<name>.parquet`` (a file or a folder of
    part files).  Filters and projections applied later reach the scan.
    """
    if name not in DDL and name not in FEEDS:
        raise KeyError(f"unknown table {name!r}")
    reader = spark.read.schema(schema(name))
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    return reader.format(fmt).load(f"{base.rstrip('/')}/{name}.{fmt}")


class Tables:
    """Lazy access to every table under one folder: ``Tables(spark, base).donor``.

    ``donation`` and ``audit_log`` extracts may deliver a row twice,
    identical in every column.  Operators remove such copies themselves with
    ``once`` after filtering and projecting, which keeps filters in the scan
    and deduplicates only the columns they use; ``donations`` and ``audit``
    give whole deduplicated tables where every column is needed.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DDL | FEEDS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def donations(self) -> DataFrame:
        """All donation columns, once per donation_id."""
        return self.donation.distinct()

    @property
    def audit(self) -> DataFrame:
        """All audit columns, once per log_id."""
        return self.audit_log.distinct()


def once(df: DataFrame, *cols: str) -> DataFrame:
    """Rows of ``df`` projected to ``cols`` (which must include the key) once each.

    For tables whose equal keys mark identical copies this is one row per
    key.  Filters applied before it are exact (copies pass or fail
    together) and reach the scan; the distinct is a hash aggregate on the
    projected columns with map-side combining.
    """
    return (df.select(*cols) if cols else df).distinct()


def key_of(name: str) -> str:
    return KEYS[name]
