"""Approximate nearest neighbours: a hierarchical navigable small-world graph for each shard.

Vectors are dealt to shards by a hash.  Each shard's graph is a few flat arrays
of neighbour numbers, one row of a table.  Blocks of queries visit every shard
and the shards' results are merged, so neither graphs nor queries are ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.llm.embedding_dedup import usable
from haemoflow.llm.support import matrix, stored, whole_groups

LINKS = 16  # neighbours of a node in the upper layers; twice as many in the lowest


@dataclass
class Graph:
    """Layers from the top: the nodes of each, and for every node the numbers of its neighbours (-1: none)."""

    x: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, x: np.ndarray, seed: int, links: int = LINKS) -> Graph:
        """``x`` has unit rows.  A node reaches layer l with a chance of ``links`` ** -l."""
        level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(links)).astype(int)
        layers = []
        for at in range(min(level.max(), 4), -1, -1):
            nodes = np.flatnonzero(level >= at)
            layers.append((nodes, neighbours(x[nodes], links if at else 2 * links)))
        return cls(x, layers)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes of each query with their cosines, nearest first (node -1: none)."""
        found = np.zeros((len(queries), 1), np.int64)
        for depth, (nodes, links) in enumerate(self.layers):
            start = found if depth else np.zeros_like(found)
            within = np.searchsorted(nodes, start.clip(0))
            near, score = _beam(self.x[nodes], links, queries, np.where(start >= 0, within, -1), min(width, len(nodes)))
            found = np.where(near >= 0, nodes[near], -1)
        return found, score


def neighbours(x: np.ndarray, most: int, candidates: int = 96) -> np.ndarray:
    """Neighbours that lead in different directions: nearest first, skipping those nearer to a chosen one than to the node.

    Free places go to the nearest of the skipped.  Every link is offered back
    to its target, so that outlying nodes can be reached.
    """
    n = len(x)
    if n == 1:
        return np.full((1, 1), -1)
    take = min(candidates, n - 1)
    near = np.empty((n, take), np.int64)
    for at in range(0, n, 512):
        s = x[at : at + 512] @ x.T
        s[np.arange(len(s)), np.arange(at, at + len(s))] = -np.inf
        part = np.argpartition(-s, take - 1, 1)[:, :take]
        near[at : at + 512] = np.take_along_axis(part, np.argsort(-np.take_along_axis(s, part, 1), 1, kind="stable"), 1)
    chosen = np.zeros((n, take), bool)
    for at in range(0, n, 256):
        c = x[near[at : at + 256]]
        to_node = np.einsum("nkd,nd->nk", c, x[at : at + 256])
        between = c @ c.transpose(0, 2, 1)
        own = chosen[at : at + 256]
        for k in range(take):
            nearer = (between[:, k] > to_node[:, k, None]) & own
            own[:, k] = ~nearer.any(1) & (own.sum(1) < most)
    order = np.argsort(~chosen, 1, kind="stable")[:, :most]
    out = np.take_along_axis(near, order, 1)
    # Links back, to nodes that few others point to first: up to half as many again.
    source, target = np.repeat(np.arange(n), out.shape[1]), out.ravel()
    weak = np.bincount(target, minlength=n)[source]
    order = np.lexsort((weak, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, most), -1)
    keep = place < most
    back[target[keep], place[keep]] = source[keep]
    return np.hstack([out, back])


def _beam(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search for all queries side by side, each with its ``width`` best nodes so far."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    seen[rows, start] = True
    best = start
    score = np.where(start >= 0, np.einsum("qkd,qd->qk", x[start], queries), -np.inf)
    open_ = start >= 0
    while open_.any():
        ask = np.where(open_, score, -np.inf)
        step = np.argsort(-ask, 1, kind="stable")[:, :4]
        go = np.take_along_axis(open_, step, 1)
        np.put_along_axis(open_, step, False, 1)
        new = np.where(go[:, :, None], links[np.take_along_axis(best, step, 1)], -1).reshape(len(queries), -1)
        new = np.sort(new, 1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        found = np.where(new >= 0, np.einsum("qkd,qd->qk", x[new], queries), -np.inf)
        best, score = np.hstack([best, new]), np.hstack([score, found])
        open_ = np.hstack([open_, new >= 0])
        order = np.argsort(-score, 1, kind="stable")[:, :width]
        best, score, open_ = (np.take_along_axis(a, order, 1) for a in (best, score, open_))
    return best, score


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 4096,
    width: int = 160,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine, other than rows with the query's own key.

    Returns ``query_id``, ``rank`` (from 1), the key and ``score``.  Equal
    scores are ordered by key.  Equal vectors share one node that knows its
    k + 1 smallest keys, so copies fill no graph.  Vectors that are null, zero
    or hold null or non-finite components take no part; a repeated row counts
    once.  Fewer than ``k`` candidates are all returned.
    """
    own = vectors.select(F.col(key).alias("id"), F.col(vector).alias("x")).where(usable("x") & F.col("id").isNotNull())
    own = own.withColumn("h", F.xxhash64(F.lit(seed), F.size("x"), "x")).distinct()
    # At most k + 1 rows of each vector leave the tasks that read them.
    first = own.withColumn("r", F.row_number().over(Window.partitionBy("h", "x").orderBy("id"))).where(F.col("r") <= k + 1)
    nodes = stored(first.groupBy("h", "x").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    shards = max(1, round(nodes.count() / shard_rows))
    # Vectors of different lengths have no cosine, so a shard holds one length.
    dealt = nodes.withColumn("size", F.size("x")).withColumn("shard", F.pmod("h", F.lit(shards)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["size", "shard"]):
            x = matrix(t.column("x"))
            graph = Graph.build(x / np.linalg.norm(x, axis=1, keepdims=True), seed)
            ids = t.column("ids").combine_chunks()
            flat = [ids.flatten().to_numpy(), ids.value_lengths().to_numpy()]
            flat += [*_flat([nodes for nodes, _ in graph.layers]), *_flat([links for _, links in graph.layers])]
            own = [t.column(c).combine_chunks()[:1] for c in ("size", "shard")]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a, pa.int64())) for a in flat]
            yield pa.RecordBatch.from_arrays([*own, pa.array([x.tobytes()], pa.binary()), *lists], names=GRAPH)

    schema = "size int, shard long, x binary, " + ", ".join(f"{c} array<long>" for c in GRAPH[3:])
    graphs = dealt.repartition("size", "shard").sortWithinPartitions("size", "shard", "h").mapInArrow(build, schema)

    asked = queries.select(F.col(key).alias("q"), F.col(vector).alias("x")).where(usable("x") & F.col("q").isNotNull()).distinct()
    asked = asked.withColumn("size", F.size("x")).withColumn("block", F.pmod(F.xxhash64("q"), F.lit(max(1, shards // 4))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    blocks = asked.groupBy("size", "shard", "block").agg(F.collect_list(F.struct("q", "x")).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch.column(c)[row].values
                x = np.frombuffer(batch.column("x")[row].as_py(), np.float64).reshape(-1, batch.column("size")[row].as_py())
                layers = list(zip(_parts(get("nodes"), get("node_counts")), _parts(get("links"), get("link_counts"))))
                norm = np.linalg.norm(x, axis=1)
                graph = Graph(x / norm[:, None], [(n, link.reshape(len(n), -1)) for n, link in layers])
                ids, copies = get("ids").to_numpy(), get("copies").to_numpy()
                ends = np.cumsum(copies)
                q, qx = get("queries").field("q").to_numpy(), matrix(get("queries").field("x"))
                for at in range(0, len(q), 256):
                    yield _answers(graph, x, ids, ends - copies, copies, q[at : at + 256], qx[at : at + 256], k, width)

    hits = graphs.join(blocks, ["size", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("vec_id").alias(key), "score")


GRAPH = ["size", "shard", "x", "ids", "copies", "nodes", "node_counts", "links", "link_counts"]


def _flat(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([a.ravel() for a in arrays]), np.array([a.size for a in arrays])


def _parts(values: pa.Array, counts: pa.Array) -> list[np.ndarray]:
    return np.split(values.to_numpy(), np.cumsum(counts.to_numpy())[:-1])


def _answers(graph: Graph, x, ids, first, copies, q, qx, k: int, width: int) -> pa.RecordBatch:
    """Of one shard: for each query the k best rows other than its own."""
    near, rough = graph.search(qx / np.linalg.norm(qx, axis=1, keepdims=True), width)
    last = rough[:, min(k, rough.shape[1] - 1), None]  # the query's own node may be among the first k + 1
    of, at = np.nonzero((near >= 0) & (rough >= last - 1e-9))
    node = near[of, at]
    # More digits than the result keeps, so that one direction scores the same at every length.
    u, v = x[node].astype(np.longdouble), qx[of].astype(np.longdouble)
    exact = ((u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1))).astype(np.float64)
    size = copies[node]
    pick = np.repeat(first[node] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    of, vec, exact = np.repeat(of, size), ids[pick], np.repeat(exact, size)
    other = vec != q[of]
    of, vec, exact = of[other], vec[other], exact[other]
    order = np.lexsort((vec, -exact, of))
    of, vec, exact = of[order], vec[order], exact[order]
    top = np.arange(len(of)) - np.searchsorted(of, of) < k
    return pa.RecordBatch.from_arrays([pa.array(q[of[top]]), pa.array(vec[top]), pa.array(exact[top])], names=["query_id", "vec_id", "score"])
