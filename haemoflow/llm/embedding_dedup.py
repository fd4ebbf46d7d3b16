"""Near-duplicate embeddings: sorted projection passes.

Each pass gives a vector a key of concatenated random hashes, the sides of
random hyperplanes it lies on.  Vectors sorted by that key have similar ones
close by, so each is compared with a window of neighbours.  Where vectors lie
dense, more of them share the leading bits of a key than a window holds; such a
run is compared in full.  Pairs that reach the threshold are united over all
passes; within each united group every pair is then compared, so that the links
of dense groups are complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.ordering import global_position
from haemoflow.llm.groups import block_pairs, components, roots
from haemoflow.llm.support import matrix, stored, whole_groups

BITS = 48  # hyperplanes in a key


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def leading_bits(rows: int, window: int) -> int:
    """Bits that cut evenly spread vectors down to windows."""
    return min(BITS, max(1, int(math.log2(max(2.0, rows / window)))))


def passes_needed(bits: int, threshold: float, recall: float) -> int:
    """Passes after which the keys of a pair at the threshold have agreed on their first ``bits`` with probability ``recall``."""
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def _links(x: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    return np.einsum("ij,ij->i", x[a], x[b]) >= threshold


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 32,
    recall: float = 0.995,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold.

    Returns one row for each input row: the key, ``n_links`` (other vectors
    linked to it directly), ``component_id`` (smallest key reachable by links)
    and ``kept`` (whether that is its own).  Rows without a usable vector or a
    label link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once, as one; a repeated row gets the same
    result each time and counts once.
    """
    # Two seeded 64-bit hashes name a vector with its label.
    name = [F.xxhash64(F.lit(s), F.size(vector), F.col(label), F.col(vector)).alias(f"_h{s}") for s in (1, 2)]
    whole = vectors.select(F.col(key).alias("id"), *name, F.col(label).alias("_label"), F.col(vector).alias("x"))
    whole = whole.where(usable("x") & F.col("_label").isNotNull() & F.col("id").isNotNull())
    members = stored(whole.select("id", "_h1", "_h2").distinct(), "vectors")
    classes = members.groupBy("_h1", "_h2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"))
    distinct = whole.join(classes.repartition("rep"), ["_h1", "_h2"]).where("id = rep").dropDuplicates(["rep", "_h1", "_h2"])
    distinct = stored(distinct.select(F.xxhash64("_h1", "_h2").alias("v"), "rep", "n", F.xxhash64("_label", F.size("x")).alias("kind"), "x"), "vectors")

    bits = leading_bits(distinct.count(), window)
    passes = passes_needed(bits, threshold, recall)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rng = np.random.default_rng([seed, size])
                x = matrix(part.column("x"))
                for p in range(passes):
                    side = x @ rng.normal(size=(size, BITS)) > 0
                    code = side @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("v"), part.column("kind"), pa.array(np.full(len(code), p), pa.int32()), pa.array(code)],
                        names=["v", "kind", "pass", "code"],
                    )

    coded = distinct.select("v", "kind", "x").mapInArrow(keys, "v long, kind long, pass int, code long")
    placed = global_position(coded, [F.col(c) for c in ("pass", "kind", "code", "v")], "place")
    # Windows hold all pairs that agree on the leading bits, except in runs longer than a window.
    alike = placed.select("v", F.xxhash64("pass", "kind", F.shiftright("code", BITS - bits)).alias("component"))
    dense = alike.groupBy("component").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > window)
    dense = alike.join(dense.repartition("_rows", "component"), "component").join(distinct.select("v", "n", "x"), "v")
    dense = _count_links(dense.drop("_rows"), threshold, block)

    # Runs of places; the first of a run also close the run before, so no window is cut.
    run = F.expr(f"place div {block}")
    ahead = (F.col("place") % block < window) & (run > 0)
    placed = placed.withColumn("run", F.explode(F.when(ahead, F.array(run, run - 1)).otherwise(F.array(run))))
    rows = placed.join(distinct.select("v", "x"), "v").repartition("run").sortWithinPartitions("run", "place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["run"]):
            v, place, kind = (t.column(c).to_numpy() for c in ("v", "place", "kind"))
            which = np.stack([kind, t.column("pass").to_numpy()], 1)
            own = place // block == t.column("run")[0].as_py()
            units: dict[int, np.ndarray] = {}
            sizes = np.array(t.column("x").combine_chunks().value_lengths())
            x = np.zeros((len(v), sizes.max()))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                units[size] = matrix(t.column("x").take(pa.array(at)))
                x[at, :size] = units[size] / np.linalg.norm(units[size], axis=1, keepdims=True)
            a, b = [], []
            for d in range(1, min(window, len(v) - 1) + 1):
                i = np.flatnonzero(own[:-d] & (which[d:] == which[:-d]).all(1))
                i = i[_links(x, i, i + d, threshold)]
                a.append(i)
                b.append(i + d)
            if a and sum(map(len, a)):
                root = roots(len(v), np.concatenate(a), np.concatenate(b))
                moved = np.flatnonzero(root != np.arange(len(v)))
                yield pa.RecordBatch.from_arrays([pa.array(v[moved]), pa.array(v[root[moved]])], names=["a", "b"])

    links = rows.mapInArrow(compare, "a long, b long").union(dense.select("v", "root"))
    united = components(links)
    groups = distinct.join(united.withColumnRenamed("node", "v"), "v").select("component", "v", "rep", "n", "x")
    return _finish(vectors, members, distinct, _count_links(groups, threshold, block), key, vector, label, name)


def _count_links(groups: DataFrame, threshold: float, most: int) -> DataFrame:
    """Compare all pairs of each group: partial link counts, and the links needed to connect each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["component", "_lo", "_hi"]):
            v, n, side = (t.column(c).to_numpy() for c in ("v", "n", "_block"))
            x = matrix(t.column("x"))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            link = x @ x.T >= threshold
            np.fill_diagonal(link, False)
            if t.column("_lo")[0] != t.column("_hi")[0]:
                link &= side[:, None] != side[None, :]
            a, b = np.nonzero(link)
            root = roots(len(v), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(v), pa.array(v[root]), pa.array(link @ n)], names=["v", "root", "links"])

    return stored(block_pairs(groups, "component", "v", most).mapInArrow(run, "v long, root long, links long"), "links")


def _finish(
    vectors: DataFrame, members: DataFrame, distinct: DataFrame, found: DataFrame, key: str, vector: str, label: str, name: list[Column]
) -> DataFrame:
    together = components(found.select(F.col("v").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("v").agg(F.sum("links").alias("links"))
    classes = distinct.select("v", "rep", "n").join(counts, "v", "left").join(together.withColumnRenamed("node", "v"), "v", "left")
    classes = classes.withColumn("component", F.coalesce("component", "v"))
    smallest = classes.groupBy("component").agg(F.min("rep").alias("component_id"))
    classes = classes.join(smallest.repartition("component_id"), "component")
    classes = classes.select("v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    rows = vectors.select(F.col(key), F.when(usable(vector) & F.col(label).isNotNull() & F.col(key).isNotNull(), F.xxhash64(*name)).alias("v"))
    out = rows.join(classes.repartition("component_id", "v"), "v", "left")
    component = F.coalesce("component_id", F.col(key))
    return out.select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept")
    )
