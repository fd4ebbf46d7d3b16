"""Similar documents by their word shingles: a MinHash forest with exact verification.

Each document enters a number of tries under a MinHash signature of its own
for each.  Within a trie, rows are sorted by signature; matches on the longest
prefixes are tried first, and the prefix is shortened until a pair at the
threshold shares one with the target probability.  Rows that meet compare their
whole signatures, and only groups held together by similar signatures compare
their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.groups import block_pairs, components, roots
from haemoflow.llm.hashing import mix, placed
from haemoflow.llm.support import batches_of_groups, chunks, flat_bytes, lean_batches, packed, stored, unpacked, whole_groups

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
DEEPER = 2  # values of a trie's signature beyond the shortest prefix that is matched
MARK_WORDS = 1 << 18  # 64-bit words in the bit set that picks candidate texts: bounds what is broadcast


def word_prints(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit print of each word (bytes between ASCII white space), and the number of words of each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    full = ~_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[ends[:-1]] = True
    begins = full.copy()
    begins[1:] &= ~full[:-1] | first[1:-1]
    start = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(start, ends))
    if not len(start):
        return np.zeros(0, np.uint64), counts
    at = np.flatnonzero(full)
    word = np.cumsum(begins[at]) - 1
    value = placed(data[at], at - start[word])
    return mix(np.add.reduceat(value, np.searchsorted(at, start))), counts


def shingles(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """The distinct prints of ``words`` words in a row of each text; a shorter text is one shingle, an empty one has none."""
    prints, counts = word_prints(*flat_bytes(texts))
    power = np.cumprod(np.full(words, _STEP))
    window = np.zeros(max(0, len(prints) - words + 1), np.uint64)
    for k in range(words):
        window += prints[k : k + len(window)] * power[k]
    window = mix(window)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(window[at : at + n - words + 1]))
        else:
            own = (prints[at : at + n] * power[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)
            out.append(mix(own) if n else np.zeros(0, np.uint64))
        at += n
    return out


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 16) -> int:
    """Shorten the prefix until a pair at the threshold shares it in one of the tries with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def signature(prints: np.ndarray, hashes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of a shingle set under each hash function."""
    add, times = hashes
    low = (prints >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(add), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(best, ((low[None, at : at + 2048] ^ add[:, None]) * times[:, None]).min(1), out=best)
    return best


def sign(docs: DataFrame, trees: int, length: int, key: str, text: str, words: int, seed: int) -> DataFrame:
    """Of each text: ``id``, the print ``h1``, ``h2`` of its shingle set, its node in each trie at depth ``length``,
    and ``sketch``: a byte of every value of its signatures, trie by trie."""
    rng = np.random.default_rng(seed)
    deep = length + DEEPER
    hashes = tuple(rng.integers(0, 2**32, trees * deep, np.uint32) | np.uint32(odd) for odd in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = shingles(batch.column("text"), words)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keep = [i for i, s in enumerate(sets) if len(s)]
            h1 = np.array([sets[i].sum(dtype=np.uint64) for i in keep], np.uint64)
            h2 = np.array([mix(sets[i] ^ _STEP).sum(dtype=np.uint64) for i in keep], np.uint64)
            lows = np.array([signature(sets[i], hashes) for i in keep], np.uint32).reshape(len(keep), trees, deep)
            node = np.tile(np.arange(1, trees + 1, dtype=np.uint64), (len(keep), 1))
            for k in range(length):
                node = mix(node * _STEP + lows[:, :, k] + np.uint64(1))
            ends = pa.array(np.arange(len(keep) + 1) * trees, pa.int32())
            columns = [pa.array(ids[keep]), *(pa.array(h.view(np.int64)) for h in (h1, h2))]
            columns.append(pa.ListArray.from_arrays(ends, pa.array(node.ravel().view(np.int64))))
            columns.append(pa.array([row.tobytes() for row in lows.astype(np.uint8)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "h1", "h2", "nodes", "sketch"])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, h1 long, h2 long, nodes array<long>, sketch binary")


def alike(sketch: np.ndarray, node: np.ndarray, tail: np.ndarray, need: float) -> np.ndarray:
    """The number of the first row that each row reaches through rows of its node with ``need`` or more equal values.

    ``tail`` holds the signature values below the node.  Each row is compared
    with the first of those that share its longest prefix; then the prefix is
    shortened value by value, up to the node itself.  Rows that are still apart
    are compared with each other, so no pair of a node is passed over.
    """
    order = np.lexsort((*tail.T[::-1], node))
    sketch, node, tail = sketch[order], node[order], tail[order]
    n = len(node)
    root = np.arange(n)
    equal = lambda a, b: (sketch[a] == sketch[b]).sum(-1) >= need
    other_node = np.r_[True, node[1:] != node[:-1]]
    for depth in range(tail.shape[1], -1, -1):
        starts = other_node | np.r_[True, (tail[1:, :depth] != tail[:-1, :depth]).any(1)]
        first = np.flatnonzero(starts)[np.cumsum(starts) - 1]
        apart = np.flatnonzero(root != root[first])
        hit = apart[equal(apart, first[apart])]
        root = root[roots(n, np.r_[hit, np.arange(n)], np.r_[first[hit], root])]
    begin = np.flatnonzero(other_node)
    mixed = np.maximum.reduceat(root, begin) != np.minimum.reduceat(root, begin)
    ends = np.r_[begin[1:], n]
    a, b = [], []
    for lo, hi in zip(begin[mixed & (ends - begin > 2)].tolist(), ends[mixed & (ends - begin > 2)].tolist()):
        for i in range(lo, hi - 1):
            others = i + 1 + np.flatnonzero(root[i + 1 : hi] != root[i])
            hit = others[equal(others, i)]
            a.append(np.full(len(hit), i))
            b.append(hit)
    if a:
        root = roots(n, np.r_[np.concatenate(a), np.arange(n)], np.r_[np.concatenate(b), root])
    out = np.empty(n, np.int64)
    out[order] = order[root]
    return out


def _meet(entries: DataFrame, trees: int, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that hold together the rows of each trie node whose signatures are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches_of_groups(batches, ["node", "_lo", "_hi"]):
            sketch = np.frombuffer(b"".join(t.column("sketch").to_pylist()), np.uint8).reshape(t.num_rows, -1)
            tree, c = t.column("tree").to_numpy(), t.column("c").to_numpy()
            tail = sketch.reshape(t.num_rows, trees, -1)[np.arange(t.num_rows), tree, -DEEPER:]
            _, node = np.unique(np.stack([t.column(x).to_numpy() for x in ("node", "_lo", "_hi")], 1), axis=0, return_inverse=True)
            # Five standard deviations below the share of equal values that a pair at the threshold expects.
            values = sketch.shape[1]
            need = values * threshold - 5 * (values * threshold * (1 - threshold)) ** 0.5
            root = alike(sketch, node.ravel(), tail, need)
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(c[root])], names=["a", "b"])

    return entries.mapInArrow(run, "a long, b long").where("a != b")


def marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among the ``wanted`` ones: all of those, and few others.

    A bit set of fixed size goes to every task, so other rows needn't be moved
    to be told apart.  With very many wanted keys it fills up and lets more
    rows pass; an exact join has to follow.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.lit(3), F.col(c)), F.lit(MARK_WORDS * 64))
    bit = lambda s: F.pmod(s, F.lit(64)).cast("int")
    slots = wanted.select(slot(key).alias("_slot"))
    words = slots.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits"))
    found = rows.withColumn("_word", F.shiftright(slot(key), 6)).join(F.broadcast(words), "_word")
    return found.where(F.getbit("_bits", bit(slot(key))) == 1).select(*rows.columns)


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    trees: int = 20,
    recall: float = 0.999,
    key: str = "doc_id",
    text: str = "text",
    block: int = 512,
    seed: int = 7,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each input row: the key, ``n_links`` (other documents
    linked to it directly) and ``class_id`` (smallest key reachable by links).
    Texts with the same shingles are compared once, as one.  A text of fewer
    words than a shingle links only with texts of the same words; null and
    blank texts and rows without a key link with nothing.  A repeated row gets
    the same result each time and counts once.
    """
    lean_batches(docs.sparkSession)
    length = prefix_length(threshold, trees, recall)
    signed = stored(sign(docs, trees, length, key, text, words, seed), "signatures")
    members = signed.select("id", "h1", "h2").distinct()
    classes = members.groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"))
    classes = stored(classes.select(F.xxhash64("h1", "h2").alias("c"), "h1", "h2", "rep", "n"), "classes")

    # One row of each class enters the tries.
    chosen = signed.join(classes, (signed.id == classes.rep) & (signed.h1 == classes.h1) & (signed.h2 == classes.h2))
    entries = chosen.select("c", F.posexplode("nodes").alias("tree", "node")).distinct()
    shared = entries.groupBy("node").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    met = stored(entries.join(shared.repartition("m", "node"), "node").drop("m"), "meetings")
    sketches = chosen.select("c", "sketch").join(met.select("c").distinct(), "c").distinct()
    links = _meet(block_pairs(met.join(sketches, "c"), "node", "c", 8 * block, met), trees, threshold)
    together = components(links)

    picked = classes.join(together.withColumnRenamed("node", "c"), "c").select("component", "c", "rep", "n", "h1", "h2")
    picked = stored(picked, "candidates")
    texts = docs.select(F.col(key).cast("long").alias("rep"), F.col(text).alias("text"))
    rows = packed(marked(texts, "rep", picked), "text").join(picked, "rep").select("component", "c", "n", "h1", "text")
    found = stored(_verify(block_pairs(rows, "component", "c", block, picked), threshold, words), "links")

    joined = components(found.select(F.col("c").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("c").agg(F.sum("links").alias("links"))
    out = classes.join(counts, "c", "left").join(joined.withColumnRenamed("node", "c"), "c", "left")
    out = out.withColumn("component", F.coalesce("component", "c"))
    smallest = out.groupBy("component").agg(F.min("rep").alias("class_id"))
    out = out.join(smallest.repartition("class_id"), "component")
    out = out.select("h1", "h2", "class_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    per_id = members.join(out.repartition("class_id"), ["h1", "h2"]).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    rows = docs.select(F.col(key))
    return rows.join(per_id, rows[key] == per_id.id, "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_id", F.col(key).cast("long")).alias("class_id")
    )


def _verify(blocks: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compare the shingle sets of all pairs of each group of candidates, block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["component", "_lo", "_hi"]):
            sets = [s for part in t.to_batches() for some in chunks(iter([part]), "text") for s in shingles(unpacked(some.column("text")), words)]
            # Of rows that repeat a key with another text, the one whose set was picked.
            picked = t.column("h1").to_numpy()
            same = np.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]) == picked
            _, once = np.unique(np.where(same, t.column("c").to_numpy(), -1), return_index=True)
            once = once[same[once]]
            t, sets = t.take(pa.array(once)), [sets[i] for i in once]
            if len(sets) < 2:
                continue
            c, n, side = (t.column(x).to_numpy() for x in ("c", "n", "_block"))
            _, number = np.unique(np.concatenate(sets), return_inverse=True)
            size = np.array([len(s) for s in sets])
            ends = np.r_[0, np.cumsum(size)]
            across = t.column("_lo")[0] != t.column("_hi")[0]
            mark = np.zeros(int(number.max()) + 1, np.int32)
            links, a, b = np.zeros(len(c), np.int64), [], []
            for i in range(len(c)):
                own = number[ends[i] : ends[i + 1]]
                mark[own] = 1
                both = np.add.reduceat(mark[number], ends[:-1])
                mark[own] = 0
                # |A and B| / |A or B| >= threshold, in whole numbers as far as possible
                hit = both >= threshold * (size[i] + size - both) - 1e-9
                hit[i] = False
                if across:
                    hit &= side != side[i]
                j = np.flatnonzero(hit)
                links[i] = n[j].sum()
                a.append(np.full(len(j), i))
                b.append(j)
            root = roots(len(c), np.concatenate(a), np.concatenate(b))
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(c[root]), pa.array(links)], names=["c", "root", "links"])

    return blocks.mapInArrow(run, "c long, root long, links long")
