"""Ordered per-key folds that stream through sorted partitions.

Some rules depend on every earlier decision for the same key (stock
allocation, lockouts, rate windows), so they cannot be a window or an
aggregate.  The input is hash-partitioned on the key and sorted within
each partition on (key, order); ``mapInPandas`` then sees each partition
as a stream of Arrow batches in that order.  A key's rows may span
batches, so fold functions carry their state across batch boundaries and
never hold more than one batch of rows plus the key's state.  Keys run in
parallel across tasks; sorting spills to disk, so a hot key costs time in
one task but not memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``keys`` and sort each partition by keys then ``order``."""
    parts = [partitions] if partitions else []
    return df.repartition(*parts, *keys).sortWithinPartitions(*[F.col(k) for k in keys], *order)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``fn`` over each partition's rows in (keys, order) order."""
    return sorted_by_key(df, keys, order, partitions).mapInPandas(fn, schema)


class MaxTree:
    """Segment tree of maxima: find the first slot holding at least ``v`` and lower it.

    Used to pick, among batches in expiry order, the first whose balance
    covers a request, in O(log n) per request.
    """

    def __init__(self, values: Sequence[int]):
        n = 1
        while n < max(1, len(values)):
            n *= 2
        self.n = n
        self.t = [-(1 << 62)] * (2 * n)
        for i, v in enumerate(values):
            self.t[n + i] = int(v)
        for i in range(n - 1, 0, -1):
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])

    def first_at_least(self, v: int) -> int:
        t = self.t
        if t[1] < v:
            return -1
        i = 1
        while i < self.n:
            i = 2 * i if t[2 * i] >= v else 2 * i + 1
        return i - self.n

    def value(self, slot: int) -> int:
        return self.t[self.n + slot]

    def set(self, slot: int, v: int) -> None:
        t = self.t
        i = self.n + slot
        t[i] = v
        i //= 2
        while i:
            t[i] = max(t[2 * i], t[2 * i + 1])
            i //= 2
