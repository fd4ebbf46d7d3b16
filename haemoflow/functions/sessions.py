"""Cut a key's history where nothing carries over, so that its pieces can be folded side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_sessions(rows: DataFrame, keys: Sequence[str], at: str, number: str, gap: Column | int, opens: Column | None = None) -> DataFrame:
    """Add ``session``: the time (``at``, a number) at which the row's session began.

    A session begins with a row that ``opens`` (any row unless given) and
    follows the last such row of its key after ``gap`` or more.  Rows before
    the first one have a NULL session.  Rows are ordered by ``at`` and
    ``number``.
    """
    opens = F.lit(True) if opens is None else opens
    order = Window.partitionBy(*keys).orderBy(at, number)
    before = F.last(F.when(opens, F.col(at)), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = opens & (before.isNull() | (F.col(at) - before >= gap))
    rows = rows.withColumn("_begins", F.when(begins, F.col(at)))
    session = F.last("_begins", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("session", session).drop("_begins")
