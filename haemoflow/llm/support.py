"""Helpers shared by the corpus operators: stored intermediates and bounded text chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haemoflow.session import new_run_dir

# Bytes of text that one step inside a task looks at together.  Work arrays
# hold several machine words per byte, so this bounds a worker's memory.
CHUNK_BYTES = 1 << 19


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy cuts the lineage: a lost executor costs the tasks it ran, never
    the steps before, and several readers see the same rows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lean_batches(spark: SparkSession) -> None:
    """Send texts to Python in smaller Arrow batches than Spark's default, which suits narrow rows; a user's own setting holds."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, "4000")


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Bytes of each string or binary value; null counts as empty."""
    return np.diff(flat_bytes(values)[1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in a row, and the offsets of the values; null counts as empty."""
    wide = values.cast(pa.large_binary())
    if wide.null_count:
        wide = wide.fill_null(b"")
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``keys``, each run whole, from rows that arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if held and tuple(values[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(values[a])
    if held:
        yield pa.Table.from_batches(held)


def batches_of_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of one or more whole runs of equal integer ``keys``, from rows that arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        cut = int(cuts[-1]) if len(cuts) else 0
        if held and (cut or tuple(values[0]) != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = tuple(values[-1])
    if held:
        yield pa.Table.from_batches(held)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def packed(rows: DataFrame, column: str) -> DataFrame:
    """Replace a text column by its compressed bytes, for texts that are moved between tasks; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", 3)
        for batch in chunks(batches, column):
            data, ends = flat_bytes(batch.column(column))
            sizes = np.diff(ends).astype("<u4")
            parts = [n.tobytes() + zstd.compress(data[a:b].tobytes(), asbytes=True) for n, a, b in zip(sizes, ends, ends[1:])]
            columns = [pa.array(parts, pa.binary()) if c == column else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = ", ".join(f"`{f.name}` {'binary' if f.name == column else f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, schema)


def unpacked(values: pa.Array) -> pa.Array:
    """The texts of a column that ``packed`` made, as bytes."""
    zstd = pa.Codec("zstd")
    return pa.array([zstd.decompress(v[4:], int.from_bytes(v[:4], "little"), asbytes=True) for v in values.to_pylist()], pa.binary())
