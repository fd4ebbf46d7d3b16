"""Removing passages that repeat across a corpus, with a logarithmic family of suffix arrays.

Matches of ``LENGTH`` bytes are found without sorting every suffix.  Each
window of that length chooses one anchor, the k-gram in it with the smallest
hash, so equal windows choose equal anchors.  Neighbouring windows with one
anchor form a stretch, and a suffix array holds one entry for each stretch,
ordered by prints of the anchor and then of the whole stretch.  Equal text thus
lies side by side, as in a suffix array over all positions, in a fortieth of
the room.

Documents come in batches, in the order of their keys.  A batch's sorted entries
are merged with those of the existing levels in one scan: a stretch that an
earlier entry equals is repeated as a whole; stretches that share only their
anchor overlap in part, and their windows are compared one by one.  New entries
become a level, which takes in the existing levels that are no larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.llm.support import chunks, flat_bytes, lean_batches, ragged
from haemoflow.session import new_run_dir

LENGTH = 100  # bytes of a match
GRAM = 24  # bytes of an anchor
_ODD = np.random.default_rng(20).integers(0, 2**63, (3, 13), np.uint64) * np.uint64(2) + np.uint64(1)
_NO_KEY = -(2**63)
OWNER, REPEATED, PARTLY = 0, 1, 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD[2, 0]
    return x ^ x >> np.uint64(29)


def _eights(data: np.ndarray) -> np.ndarray:
    """A mixed print of the eight bytes from each position on; zeros follow the data."""
    x = np.concatenate([data, np.zeros(2 * LENGTH, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        x = x[:-k] | x[k:] << np.uint64(8 * k)
    return _mix(x)


def _windows(eights: np.ndarray, start: np.ndarray, row: int) -> np.ndarray:
    """Prints of the ``LENGTH`` bytes from each start on."""
    at = [*range(0, LENGTH - 7, 8), LENGTH - 8]
    total = np.zeros(len(start), np.uint64)
    for k, a in enumerate(at):
        total += eights[start + a] * _ODD[row, k % 13]
    return _mix(total)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of all texts: anchor print, stretch print, text number, first window and number of further windows."""
    e = _eights(data)
    gram = _mix(e[:-16] * _ODD[0, 0] + e[8:-8] * _ODD[0, 1] + e[16:] * _ODD[0, 2])
    low = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - GRAM + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:])[: len(data)]
    size = np.diff(ends)
    valid = np.ones(len(data), bool)
    tail = np.minimum(size, LENGTH - 1)
    valid[ragged(ends[1:] - tail, tail)] = False
    start = np.flatnonzero(valid)
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1]
    whole = _mix(_windows(e, first, 0) * _ODD[1, 0] + _windows(e, last, 0) * _ODD[1, 1] + (last - first).astype(np.uint64))
    text = np.searchsorted(ends, first, "right") - 1
    return gram[anchor[new]].view(np.int64), whole.view(np.int64), text, first - ends[text], last - first


# A place in a document is one number: 20 bits that tell apart rows of one key with different texts, the first
# window's offset, and how many more windows follow.
def _place(tag: np.ndarray, offset: np.ndarray, more: np.ndarray) -> np.ndarray:
    return tag << 40 | offset << 8 | more


def _short(prints: np.ndarray) -> np.ndarray:
    """The 40 bits of a second print that are kept: with the 64 of the first they tell apart any corpus."""
    return (prints.view(np.uint64) >> np.uint64(24)).view(np.int64)


def _entries(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            key, whole, text, offset, more = stretches(*flat_bytes(batch.column("_text")))
            doc, tag = batch.column("_doc").to_numpy(), batch.column("_tag").to_numpy()
            out = key, _short(whole), doc[text], _place(tag[text], offset, more)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], names=["a", "b", "doc", "at"])

    return rows.select("_doc", "_tag", "_text").mapInArrow(run, "a long, b long, doc long, at long")


def _above(x: np.ndarray, key: int | None) -> np.ndarray:
    """Which entries are of documents with keys over ``key`` (None: all)."""
    return np.full(len(x), True) if key is None else x[:, 2] > key


def _scan(rows: DataFrame, partly: bool, new_above: int | None = None, kept_above: int | None = None) -> DataFrame:
    """Merge sorted entries: the first of equal ones owns the text, later ones repeat it.

    With ``partly``, owners of documents over ``kept_above`` are told too, and
    owners that share ``a`` with another one, where documents over ``new_above``
    are new: what older owners share among themselves is known already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner = np.zeros((0, 4), np.int64)  # the last owner, whose successor isn't known yet
        shares = False  # whether it shares ``a`` with the owner before it
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([batch.column(c).to_numpy() for c in ("a", "b", "doc", "at")], 1)
            x = np.concatenate([owner, new])
            first = np.r_[True, (x[1:, :2] != x[:-1, :2]).any(1)]
            own = np.flatnonzero(first)
            of = x[own[np.cumsum(first) - 1]]
            later = (x[:, 2:] != of[:, 2:]).any(1)  # a repeated row is no later place
            out = [(REPEATED, x[later])]
            o = x[own]
            new_owner = _above(o, new_above)
            same = (o[1:, 0] == o[:-1, 0]) & (new_owner[1:] | new_owner[:-1])
            both = np.r_[shares, same] | np.r_[same, False]
            if partly:
                out += [(OWNER, o[:-1][_above(o[:-1], kept_above)]), (PARTLY, o[:-1][both[:-1]])]
            owner, shares = o[-1:], bool(np.r_[shares, same][-1])
            yield from _found(out)
        if partly and len(owner):
            yield from _found([(OWNER, owner[_above(owner, kept_above)]), (PARTLY, owner[[shares]])])

    sorted_rows = rows.repartition("a").sortWithinPartitions("a", "b", "doc", "at")
    return sorted_rows.mapInArrow(run, "a long, b long, doc long, at long, kind int")


def _found(parts: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for kind, x in parts:
        if len(x):
            columns = [pa.array(np.ascontiguousarray(x[:, i])) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(x), kind), pa.int32())], names=["a", "b", "doc", "at", "kind"])


@dataclass
class Level:
    """Sorted entries of some batches in a row: their size, the key that their documents are above, and the files."""

    size: int
    above: int | None
    path: str


@dataclass
class SuffixIndex:
    """Levels of sorted entries in the shared folder, each smaller than the one before."""

    spark: SparkSession
    levels: list[Level] = field(default_factory=list)
    found: list[str] = field(default_factory=list)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema("a long, b long, doc long, at long").parquet(path)

    def add(self, rows: DataFrame, size: int = 1, above: int | None = None, last: bool = False) -> None:
        """Scan a batch against all levels and keep it as a new one, unless it is the ``last``.

        Its documents have keys over ``above``, those of earlier batches don't.
        The scan puts the entries of all levels in order, so it also merges the
        new level with those that are no larger.
        """
        entries = _entries(rows)
        for level in self.levels:
            entries = entries.union(self._read(level.path))
        path = new_run_dir(self.spark, "suffix-scan")
        new = Level(size, above, f"{path}/kind={OWNER}")
        while not last and self.levels and self.levels[-1].size <= new.size:
            merged = self.levels.pop()
            new.size, new.above = new.size + merged.size, merged.above
        scanned = _scan(entries, partly=True, new_above=above, kept_above=new.above)
        if last:
            scanned = scanned.where(F.col("kind") != OWNER)
        scanned.write.partitionBy("kind").parquet(path)
        self.found.append(path)
        if not last:
            self.levels.append(new)

    def places(self, kind: int) -> DataFrame:
        """Places of one kind that the scans of all batches have found."""
        schema = "a long, doc long, at long, kind int"
        parts = [self.spark.read.schema(schema).parquet(p).where(F.col("kind") == kind).select("a", "doc", "at") for p in self.found]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out


def _by_document(places: DataFrame) -> DataFrame:
    """The places of each document as one list, no longer than its text."""
    tag = F.shiftright("at", 40)
    return places.groupBy(F.col("doc").alias("_doc"), tag.alias("_tag")).agg(F.collect_set(F.col("at").bitwiseAND((1 << 40) - 1)).alias("_at"))


def _packed(rows: DataFrame) -> DataFrame:
    """Replace ``_text`` by its bytes, compressed, since whole texts are moved between tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", 1)
        for batch in chunks(batches, "_text"):
            data, ends = flat_bytes(batch.column("_text"))
            parts = [zstd.compress(data[a:b].tobytes(), asbytes=True) for a, b in zip(ends, ends[1:])]
            columns = [batch.column(c) for c in batch.schema.names if c != "_text"]
            names = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(ends)), pa.array(parts, pa.binary())], names=[*names, "_n", "_packed"])

    return rows.mapInArrow(run, _schema(rows, "_text") + ", _n long, _packed binary")


def _schema(rows: DataFrame, *without: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in without)


def _partly_repeated(rows: DataFrame, places: DataFrame, most: int) -> DataFrame:
    """Compare single windows of the stretches that share an anchor but differ: those with an earlier equal.

    Stretches with one anchor meet with their text, which takes far less room
    than all their windows.  An anchor that more than ``most`` stretches
    share has its windows dealt out and compared by their prints instead.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd")
        for batch in batches:
            for doc, tag, n, packed, found in zip(*(batch.column(c) for c in ("_doc", "_tag", "_n", "_packed", "_found"))):
                data = zstd.decompress(packed.as_py(), n.as_py(), asbytes=True)
                at, anchor = (found.values.field(c).to_numpy() for c in ("at", "a"))
                start, more = at >> 8 & 0xFFFFFFFF, at & 255
                parts = [data[x:y] for x, y in zip(start.tolist(), (start + more + LENGTH).tolist())]
                columns = [pa.array(anchor), pa.array(np.full(len(at), doc.as_py())), pa.array(at), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "doc", "at", "part"])

    found = places.groupBy(F.col("doc").alias("_doc"), F.shiftright("at", 40).alias("_tag")).agg(F.collect_set(F.struct("at", "a")).alias("_found"))
    touched = _packed(rows.select("_doc", "_tag", "_text")).join(found, ["_doc", "_tag"])
    parts = touched.mapInArrow(cut, "a long, doc long, at long, part binary").repartition("a").sortWithinPartitions("a", "doc", "at")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None  # rows of the last anchor so far; the anchor whose windows are dealt out
        for batch in batches:
            t = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not t.num_rows:
                continue
            anchor = t.column("a").to_numpy()
            done = int(np.searchsorted(anchor == anchor[-1], True))  # rows before the last anchor
            if large is not None:
                k = int((anchor == large).sum())
                yield from _single_windows(t.slice(0, k))
                t, anchor, done = t.slice(k), anchor[k:], max(0, done - k)
                if t.num_rows:
                    large = None
            if done:
                yield from _compare_windows(t.slice(0, done))
            rest = t.slice(done)
            if rest.num_rows > most:
                large = int(anchor[-1])
                yield from _single_windows(rest)
                rest = rest.slice(0, 0)
            held = rest.combine_chunks().to_batches()[0] if rest.num_rows else None
        if held is not None:
            yield from _compare_windows(pa.Table.from_batches([held]))

    path = new_run_dir(rows.sparkSession, "suffix-parts")
    parts.mapInArrow(compare, "a long, b long, doc long, at long, kind int").write.partitionBy("kind").parquet(path)
    done = rows.sparkSession.read.schema("a long, b long, doc long, at long, kind int").parquet(path)
    single = _scan(done.where(F.col("kind") == PARTLY).drop("kind"), partly=False)
    return done.where(F.col("kind") == REPEATED).select("doc", "at").union(single.select("doc", "at"))


def _all_windows(t: pa.Table) -> tuple[np.ndarray, ...]:
    """Of every window in the stretches: its two prints, its stretch, and its number there."""
    data, ends = flat_bytes(t.column("part").combine_chunks())
    count = np.diff(ends) - LENGTH + 1
    start, of = ragged(ends[:-1], count), np.repeat(np.arange(len(count)), count)
    e = _eights(data)
    return _windows(e, start, 0).view(np.int64), _short(_windows(e, start, 1)), of, start - ends[of]


def _single_windows(t: pa.Table) -> Iterator[pa.RecordBatch]:
    if t.num_rows:
        a, b, of, number = _all_windows(t)
        first = t.column("at").to_numpy()[of]
        yield from _found([(PARTLY, np.stack([a, b, t.column("doc").to_numpy()[of], (first & ~255) + (number << 8)], 1))])


def _compare_windows(t: pa.Table) -> Iterator[pa.RecordBatch]:
    """Runs of windows that equal a window of an earlier stretch, or of the same one further left."""
    a, b, of, number = _all_windows(t)
    doc, at = t.column("doc").to_numpy()[of], t.column("at").to_numpy()[of]
    place = (at & ~255) + (number << 8)
    order = np.lexsort((place, doc, b, a))
    x = np.stack([a, b, doc, place], 1)[order]
    first = np.r_[True, (x[1:, :2] != x[:-1, :2]).any(1)]
    owner = x[np.flatnonzero(first)[np.cumsum(first) - 1]]
    repeated = np.sort(order[(x[:, 2:] != owner[:, 2:]).any(1)])
    if len(repeated):
        new = np.flatnonzero(np.r_[True, (np.diff(repeated) != 1) | (np.diff(of[repeated]) != 0)])
        more = np.diff(np.r_[new, len(repeated)]) - 1
        out = x[: len(new)] * 0
        out[:, 2], out[:, 3] = doc[repeated[new]], place[repeated[new]] + more
        yield from _found([(REPEATED, out)])


def batch_sizes(batches: int) -> list[int]:
    """Three equal batches, then each as large as all before it: the scans together read about twice the corpus, however many they are."""
    sizes = [1] * min(batches, 3)
    while len(sizes) < batches:
        sizes.append(sum(sizes))
    return sizes


def remove_repeats(
    docs: DataFrame,
    batches: int = 5,
    key: str = "doc_id",
    text: str = "text",
    whole_characters: bool = False,
    most_together: int = 10_000,
) -> DataFrame:
    """Take out every byte covered by ``LENGTH`` bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller key, or further left in the same
    one.  Strings are judged on the whole input, not on what is left.  With
    ``whole_characters``, characters that are covered in part stay.  A task
    compares up to ``most_together`` overlapping stretches in memory, and more
    of them by sorted prints, with the same result.  Returns
    all columns but the text, and ``n_bytes``, ``n_removed``, ``spans`` (the
    removed runs as pairs of start and end) and ``kept`` (the remaining bytes);
    a column of the input with one of these names is left out.  A null text is
    an empty one, a null key comes first, and rows that repeat both key and
    text are one document, listed each time.
    """
    lean_batches(docs.sparkSession)
    new = ("n_bytes", "n_removed", "spans", "kept")
    others = [c for c in docs.columns if c != text and c not in new]
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        *others,
        F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("_doc"),
        F.xxhash64(content).bitwiseAND(0xFFFFF).alias("_tag"),
        content.alias("_text"),
    )
    index = SuffixIndex(docs.sparkSession)
    sizes = batch_sizes(batches)
    cuts = [sum(sizes[:i]) / sum(sizes) for i in range(1, batches)]
    bounds = docs.select(F.col(key).cast("long").alias("k")).approxQuantile("k", cuts, 0.01) if cuts else []
    low, weight = [None], [sizes[0]]
    for bound, size in zip(sorted(map(int, bounds)), sizes[1:]):
        if bound != low[-1]:  # few keys can have equal bounds
            low.append(bound)
            weight.append(size)
    for i, above in enumerate(low):
        part = rows if above is None else rows.where(F.col(key) > above)
        if i + 1 < len(low):
            part = part.where(F.col(key).isNull() | (F.col(key) <= low[i + 1]))
        index.add(part, weight[i], above, last=i + 1 == len(low))

    repeated = index.places(REPEATED).select("doc", "at").union(_partly_repeated(rows, index.places(PARTLY), most_together))
    marked = _packed(rows).join(_by_document(repeated), ["_doc", "_tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd")
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                removed, spans, kept = [], [], []
                for n, packed, at in zip(*(part.column(c) for c in ("_n", "_packed", "_at"))):
                    data = zstd.decompress(packed.as_py(), n.as_py(), asbytes=True) if n.as_py() else b""
                    runs = _runs(at.values.to_numpy()) if at.is_valid else np.zeros((0, 2), np.int64)
                    if whole_characters and len(runs):
                        runs = _inward(np.frombuffer(data, np.uint8), runs)
                    edges = [0, *runs.ravel().tolist(), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(len(data) - len(kept[-1]))
                    spans.append(runs.tolist())
                columns = [*(part.column(c) for c in others), part.column("_n"), pa.array(removed, pa.int64())]
                lists = [pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *lists], names=[*others, *new])

    schema = ", ".join([_schema(docs.select(*others))] * bool(others) + ["n_bytes long, n_removed long, spans array<array<long>>, kept binary"])
    return marked.select(*others, "_n", "_packed", "_at").mapInArrow(cut, schema)


def _runs(at: np.ndarray) -> np.ndarray:
    """Maximal runs of covered bytes, as starts and ends, from places without their tags."""
    at = np.sort(at)
    start, end = at >> 8, np.maximum.accumulate((at >> 8) + (at & 255) + LENGTH)
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return np.stack([start[new], end[np.r_[new[1:], len(at)] - 1]], 1)


def _inward(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Shrink runs to the beginnings of UTF-8 characters; bytes that go on with a character are 10xxxxxx."""
    begins = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
    start = begins[np.searchsorted(begins, runs[:, 0])]
    end = begins[np.searchsorted(begins, runs[:, 1], "right") - 1]
    return np.stack([start, end], 1)[start < end]
