"""Passages that repeat a few words over and over: recursive frequency splitting, then a scan by lags.

A word within a run occurs at least as often as the run has periods.  So a word
that is rarer than that splits the text, and within the shorter segments more
words are too rare.  Hardly any ordinary text is left when nothing splits any
more, and only what is left is searched for repeats, lag by lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.support import chunks, lean_batches, ragged

AT_ONCE = 1 << 21  # pairs of blocks that are compared together


def split_by_frequency(word: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that can lie in a run, and the segment of each.

    ``word`` numbers the words of all texts in a row, and ``text`` tells whose
    they are.  Every word of a segment returned occurs at least ``repeats``
    times in it, and no segment has fewer than ``shortest`` words.
    """
    place, segment = np.arange(len(word)), text
    while len(place):
        same, _ = pd.factorize(segment * (len(word) + 1) + word[place])
        often = np.bincount(same)[same] >= repeats
        if often.all():
            break
        place, segment = place[often], segment[often]
        if not len(place):
            break
        segment = np.cumsum(np.r_[False, (np.diff(place) > 1) | (np.diff(segment) != 0)])
        long = np.bincount(segment)[segment] >= shortest
        place, segment = place[long], segment[long]
    return place, segment


def scan_lags(word: np.ndarray, segment: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all maximal runs within segments.

    A run of period q with three periods or more holds two equal blocks of q
    words side by side, of which the first begins at a multiple of q.  So for
    each lag only such blocks are compared: in all n log n of them for n words.
    Blocks of 2, 4, 8 ... words are numbered beforehand, so comparing is exact
    and takes two look-ups.  Equal blocks are then extended both ways.
    """
    first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    size = np.diff(np.r_[first, len(word)])
    names = [word]
    while 2 << len(names) - 1 <= size.max():
        half, last = 1 << len(names) - 1, names[-1]
        wide = np.full(len(word), -1, np.int64)
        wide[: len(word) - half] = pd.factorize(last[: len(word) - half] * (len(word) + 1) + last[half:])[0]
        names.append(wide)
    names = np.stack(names)

    lags = size // repeats
    home = np.repeat(np.arange(len(size)), lags)
    lag = ragged(np.ones(len(size), np.int64), lags)
    blocks = size[home] // lag - 1
    ends, found, at = np.cumsum(blocks), [], 0
    while at < len(lag):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, side="right")))
        p, h = np.repeat(lag[at:to], blocks[at:to]), np.repeat(home[at:to], blocks[at:to])
        a = first[h] + ragged(np.zeros(to - at, np.int64), blocks[at:to]) * p
        hit = word[a] == word[a + p]
        a, p, h = a[hit], p[hit], h[hit]
        level = np.frexp(p)[1] - 1
        tail = p - (1 << level)
        hit = (names[level, a] == names[level, a + p]) & (names[level, a + tail] == names[level, a + p + tail])
        a, p, h = a[hit], p[hit], h[hit]
        fresh = np.ones(len(a), bool)  # the next block of a run that is known already adds nothing
        fresh[1:] = (p[1:] != p[:-1]) | (a[1:] != a[:-1] + p[1:])
        found.append((a[fresh], p[fresh], h[fresh]))
        at = to
    a, p, h = (np.concatenate(x) for x in zip(*found))
    start, end = a.copy(), a + p
    low, high = first[h], (first + size)[h]
    for level in range(len(names) - 1, -1, -1):
        step = 1 << level
        back = np.maximum(start - step, 0)
        start -= step * ((start - step >= low) & (names[level, back] == names[level, back + p]))
        on = np.minimum(end, len(word) - 1)
        end += step * ((end + step <= high) & (names[level, on] == names[level, on - p]))

    long = end - start >= np.maximum(shortest, repeats * p)
    start, end, p = start[long], end[long], p[long]
    order = np.lexsort((p, end, start))
    start, end, p = start[order], end[order], p[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    return start[smallest], end[smallest], p[smallest]


def find_runs(word: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs of all texts, as places in ``word``, by start and period."""
    place, segment = split_by_frequency(word, text, shortest, repeats)
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    start, end, period = scan_lags(pd.factorize(word[place])[0], segment, shortest, repeats)
    start, end = place[start], place[end - 1] + 1
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of each text, and keep only the first period of each.

    Words are what stands between ASCII white space, numbered from 0.  A run is
    a stretch of at least ``shortest`` words and ``repeats`` (3 or more) times
    its smallest period, which the words beside it don't continue.

    Returns for each row the key, ``runs`` (start, length and period, by start
    and period) and ``kept``: the words in no run or in the first period of
    every run they belong to, joined by one space.  A null or blank text has no runs and
    keeps the empty text; repeated rows are handled each; other columns are
    left out.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    lean_batches(docs.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = [t.split() for t in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
            number: defaultdict[bytes, int] = defaultdict(count().__next__)
            sizes = np.array([len(w) for w in words], np.int64)
            first = np.cumsum(sizes) - sizes
            word = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
            start, end, period = find_runs(word, np.repeat(np.arange(len(words)), sizes), shortest, repeats)

            edges = np.zeros(len(word) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            keep = np.cumsum(edges) == 0
            home = np.searchsorted(first + sizes, start, side="right")
            for i in np.unique(home).tolist():
                words[i] = list(compress(words[i], keep[first[i] : first[i] + sizes[i]].tolist()))
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[home], end - start, period)], fields=list(run_type))
            ends = pa.array(np.searchsorted(home, np.arange(len(words) + 1)), pa.int32())
            kept = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(ends, found), kept], names=["key", "runs", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, runs array<struct<start:long,length:long,period:long>>, kept string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
