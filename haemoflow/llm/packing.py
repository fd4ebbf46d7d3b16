"""Packing documents into training sequences: bounded-space online best-fit.

Each task packs the pieces it reads, as they come, into a fixed number of open
sequences.  A bitset with one bit for each amount of free space finds the
tightest open sequence that still takes a piece; when too many are open, the
fullest closes.  Sequences that end with room are then packed once more, as
whole blocks, across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.bpe import codec, read_spec
from haemoflow.llm.support import chunks, lean_batches, ragged, stored

LOOKAHEAD = 8192  # pieces that a task puts in order, largest first, before it places them


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, end each with the id ``end`` and cut those longer than ``length``.

    Returns the key, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).  All
    pieces of a longer document but the first are full.  A null text is an
    empty one: a single piece that holds the end id.
    """
    lean_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec.value)
        for batch in chunks(batches, "text"):
            ids, counts = bpe.encode(batch.column("text").fill_null("").to_pylist())
            whole = np.full(len(ids) + len(counts), end, "<u4")
            first = np.cumsum(counts + 1) - (counts + 1)
            whole[ragged(first, counts)] = ids
            pieces = counts // length + 1
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = ragged(np.zeros(len(counts), np.int64), pieces)
            head = counts % length + 1  # of counts + 1 ids, what full pieces leave to the first
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * length)
            size = np.where(piece == 0, head[doc], length)
            raw, at = whole.tobytes(), 4 * (first[doc] + start)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + 4 * size).tolist())], pa.binary()),
                ],
                names=["key", "piece", "start", "length", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


class OpenBins:
    """At most ``most`` open bins of one capacity, found by free space."""

    def __init__(self, capacity: int, most: int, first_id: int) -> None:
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits, self.open = 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the open bin that it fills best, or into a new one: the bin's id and the item's offset."""
        fits = self.bits >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            bin_id = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, bin_id = self.capacity, self.next_id
            self.next_id += 1
        if free > size:
            self.by_free[free - size].append(bin_id)
            self.bits |= 1 << (free - size)
            self.open += 1
        return bin_id, self.capacity - free

    def _take(self, free: int) -> int:
        bin_id = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        self.open -= 1
        return bin_id


def _pack(rows: DataFrame, size: str, capacity: int, open_bins: int, bin_name: str, offset_name: str) -> DataFrame:
    """Add a bin and an offset to each row; bins never cross tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, LOOKAHEAD):
                part = batch.slice(at, LOOKAHEAD)
                sizes = part.column(size).to_numpy()
                order = np.argsort(-sizes, kind="stable")
                placed = np.array([bins.place(s) for s in sizes[order].tolist()], np.int64).reshape(-1, 2)
                out = np.empty_like(placed)
                out[order] = placed
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(out[:, 0]), pa.array(out[:, 1])], names=[*part.schema.names, bin_name, offset_name]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, {bin_name} long, {offset_name} long")


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece is placed once, repeated rows included, and a sequence has no
    gaps.  Other columns pass through.  An empty table gives no rows.
    """
    placed = stored(_pack(pieces, "length", capacity, open_bins, "_bin", "_at"), "packing")
    used = placed.groupBy("_bin").agg(F.sum("length").alias("_used"))
    # Bins with room: at most open_bins for each task, and the few that closed early.
    loose = used.where(F.col("_used") <= capacity * 7 // 8)
    # Adaptive execution gathers these few rows into tasks of a useful size.  Their order is fixed, so a task that runs again repeats its bins.
    moved = _pack(loose.repartition("_bin").sortWithinPartitions("_bin"), "_used", capacity, open_bins, "_to", "_shift")
    moved = moved.select("_bin", F.bitwise_not("_to").alias("_to"), "_shift")  # ids below 0 are free
    return (
        placed.join(moved, "_bin", "left")
        .withColumn("sequence_id", F.coalesce("_to", "_bin"))
        .withColumn("offset", F.col("_at") + F.coalesce("_shift", F.lit(0)))
        .drop("_bin", "_at", "_to", "_shift")
    )
