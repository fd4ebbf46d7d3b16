"""Tables that change together: written aside, then published by one commit record.

A store is a folder.  A run writes its tables into a folder of its own, where no
reader looks, and ends by adding one small file that names them all.  So a
reader sees every table of a run or none, and a run that failed or was sent
twice changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "seq long, run string, name string, path string, appended boolean, columns string"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table at ``path``, or None while nothing has been written there.

    Any other failure is raised: taken for a missing table, it would start
    again from empty state.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Run:
    """Tables that one run writes; nobody else sees them until the run is published."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: list[tuple[str, str, bool, str]] = []

    def _write(self, tables: dict[str, DataFrame], appended: bool) -> dict[str, DataFrame]:
        def write(name: str) -> DataFrame:
            path = f"{self.folder}/{name}"
            tables[name].write.parquet(path)
            return self.spark.read.schema(tables[name].schema).parquet(path)

        with ThreadPoolExecutor(max_workers=4) as pool:
            done = dict(zip(tables, pool.map(write, tables)))
        self.written += [(name, f"{self.folder}/{name}", appended, df.schema.json()) for name, df in tables.items()]
        return done

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables that take the place of earlier ones of the same names; returns them as written."""
        return self._write(tables, False)

    def append(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write rows that are added to the tables of these names; returns the new rows as written."""
        return self._write(tables, True)


class Store:
    """Published tables below one folder, for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list:
        """One row for each table of each run: small, however large the tables are."""
        found = read_if_written(self.spark, f"{self.root}/commits")
        return [] if found is None else sorted(found.collect(), key=lambda r: r.seq)

    def runs(self) -> list[str]:
        """The published runs, oldest first."""
        return list(dict.fromkeys(r.run for r in self._commits()))

    def table(self, name: str) -> DataFrame:
        """The published rows of a table: the latest replacement and what was appended since."""
        rows = [r for r in self._commits() if r.name == name]
        if not rows:
            raise KeyError(f"no table {name!r} has been published")
        first = max((i for i, r in enumerate(rows) if not r.appended), default=0)
        columns = StructType.fromJson(json.loads(rows[-1].columns))
        return self.spark.read.schema(columns).parquet(*[r.path for r in rows[first:]])

    @contextmanager
    def publish(self, run: str) -> Iterator[Run]:
        """Write tables within the block; they are published together when it ends without an error.

        A run that was published before is not published again: its tables are
        written aside and left there.
        """
        own = Run(self.spark, f"{self.root}/data/{uuid.uuid4().hex}")
        yield own
        commits = self._commits()
        if own.written and all(r.run != run for r in commits):
            seq = max((r.seq for r in commits), default=0) + 1
            rows = [(seq, run, *written) for written in own.written]
            # One task writes one file, which appears whole or not at all.
            self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
