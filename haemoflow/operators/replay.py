"""Supply replayed day by day: donations credit batches, and waiting requests are served as soon as stock allows.

Which batch a donation credits doesn't depend on what was served, so credits
are worked out for all days at once and reach the replay as one row for each
blood group and day.  Serving is sequential within a blood group: it runs as an
ordered fold with two trees, one over batches by expiry and one over waiting
requests in queue order, so that a day costs time only for requests it serves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.functions.columns import urgency_rank
from haemoflow.functions.fold import MaxTree, fold_by_key
from haemoflow.functions.ordering import position_within
from haemoflow.operators.supply import cents, credit_postings
from haemoflow.policy import POLICY

SERVED = "request_id long, served_day int, inventory_id long, opened_day int"
_ABSENT = -(1 << 62)
_NO_DAY = -1
_EPOCH = dt.date(1970, 1, 1)


class _Group:
    """Batches and waiting requests of one blood group while its days pass."""

    def __init__(self, waiting: int):
        self.queue = MaxTree([_ABSENT] * waiting)  # needs with their sign turned: the smallest is the largest
        self.requests = [0] * waiting
        self.batches: list[tuple[int, int, int]] = []  # expiry day, id, day of opening
        self.balances: list[int] = []
        self.slot_of: dict[tuple[int, int], int] = {}
        self.expired = 0
        self.stock: MaxTree | None = None

    def add_batch(self, expiry: int, inventory_id: int, opened: int, balance: int) -> None:
        self.slot_of[inventory_id, opened] = len(self.batches)
        self.batches.append((expiry, inventory_id, opened))
        self.balances.append(balance)

    def credit(self, inventory_id: int, opened: int, units: int) -> None:
        slot = self.slot_of.get((inventory_id, opened))
        if slot is not None:
            self.stock.set(slot, max(self.stock.value(slot), 0) + units)

    def wait(self, place: int, request_id: int, need: int) -> None:
        self.requests[place] = request_id
        self.queue.set(place, -need)

    def serve(self, day: int, out: list[tuple]) -> None:
        """Serve, in queue order, every waiting request that a batch can cover.

        Balances only fall while a day is served, so a request that was passed
        over stays out of reach until the next credit.
        """
        while self.expired < len(self.batches) and self.batches[self.expired][0] <= day:
            self.stock.set(self.expired, _ABSENT)
            self.expired += 1
        while (most := self.stock.t[1]) != _ABSENT and (place := self.queue.first_at_least(-most)) >= 0:
            need = -self.queue.value(place)
            slot = self.stock.first_at_least(need)
            self.stock.set(slot, self.stock.value(slot) - need)
            self.queue.set(place, _ABSENT)
            _, inventory_id, opened = self.batches[slot]
            out.append((self.requests[place], day, None if opened != _NO_DAY else inventory_id, None if opened == _NO_DAY else opened))


def _replay_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive by group: its queue's length (kind 0), its batches by expiry (1), then credits (2) and requests (3) by day."""

    def frame(rows: list[tuple]) -> pd.DataFrame:
        columns = zip(*rows)
        return pd.DataFrame({c.split()[0]: pd.array(v, dtype="Int64") for c, v in zip(SERVED.split(", "), columns)})

    name, group, today = None, None, None
    for pdf in frames:
        out: list[tuple] = []
        for g, kind, day, number, opened, place, units in zip(
            *(pdf[c].tolist() for c in ("blood_group_id", "kind", "day", "number", "opened", "place", "units"))
        ):
            if today is not None and (g != name or day != today):
                group.serve(today, out)
                today = None
            if kind == 0:
                name, group = g, _Group(place)
            elif kind == 1:
                group.add_batch(day, number, opened, units)
            else:
                if group.stock is None:
                    group.stock = MaxTree(group.balances)
                today = day
                if kind == 2:
                    group.credit(number, opened, units)
                else:
                    group.wait(place - 1, number, units)
        if out:
            yield frame(out)
    out = []
    if today is not None:
        group.serve(today, out)
    if out:
        yield frame(out)


def daily_credits(postings: DataFrame, blood_inventory: DataFrame, shelf_life_days: int = POLICY.shelf_life_days) -> DataFrame:
    """Units credited for each blood group and day, with the batch that gets them.

    At most one row for each group and calendar day: blood_group_id, day,
    inventory_id (NULL for a batch opened here), opened_on, expiry_date and
    units.
    """
    days = postings.groupBy("blood_group_id", "donation_date").agg(F.sum("units_donated").alias("units"))
    return credit_postings(days, blood_inventory, shelf_life_days).withColumnRenamed("donation_date", "day")


def stock_before(blood_inventory: DataFrame, credits: DataFrame, served: DataFrame | None = None, since=None) -> DataFrame:
    """All batches, opened ones included, with their balance in hundredths at the start of the day ``since``.

    Batches not yet opened then have a NULL balance.  ``served`` holds what
    was handed out before: inventory_id, opened_on and units_required.
    """
    existing = blood_inventory.select(
        "blood_group_id", "inventory_id", F.lit(None).cast("date").alias("opened_on"), "expiry_date", cents("units_available").alias("balance")
    )
    opened = credits.where("inventory_id is null").select("blood_group_id", "inventory_id", "opened_on", "expiry_date").distinct()
    if since is None:
        return existing.unionByName(opened.withColumn("balance", F.lit(None).cast("long")))
    moves = credits.where(F.col("day") < F.lit(since)).select("blood_group_id", "inventory_id", "opened_on", cents("units").alias("moved"))
    if served is not None:
        given = served.select("blood_group_id", "inventory_id", "opened_on", (-cents("units_required")).alias("moved"))
        moves = moves.unionByName(given)
    same = ["blood_group_id", F.coalesce("inventory_id", F.lit(0)).alias("_i"), F.coalesce("opened_on", F.lit(_EPOCH)).alias("_o")]
    moved = moves.groupBy(*same).agg(F.sum("moved").alias("moved"))
    rows = existing.unionByName(opened.withColumn("balance", F.when(F.col("opened_on") < F.lit(since), F.lit(0)).cast("long")))
    rows = rows.select("*", *same[1:]).join(moved, ["blood_group_id", "_i", "_o"], "left")
    return rows.select("blood_group_id", "inventory_id", "opened_on", "expiry_date", (F.col("balance") + F.coalesce("moved", F.lit(0))).alias("balance"))


def replay(pending: DataFrame, batches: DataFrame, credits: DataFrame, since=None) -> DataFrame:
    """When each pending request could first be served, and from which batch.

    Each day credits come first.  Then every request dated that day or earlier
    that still waits takes all its units from one batch of its group: by
    urgency (unknown first, then Critical, Urgent, Normal), due date (missing
    first) and id, from the batch that expires first, lowest id first and
    opened ones last.  ``since`` starts at a later day, with the ``batches`` of
    ``stock_before`` and the requests still waiting then.

    Returns a row for each request served: request_id, served_on, inventory_id
    and opened_on (of which one is NULL).  Requests larger than any batch could
    ever cover, and batches that never cover any, don't enter the fold.
    A task holds the batches and the waiting requests of one blood group.
    """
    if since is not None:
        credits = credits.where(F.col("day") >= F.lit(since))
    number, opened = F.coalesce("inventory_id", F.lit(0)).alias("number"), F.coalesce(F.unix_date("opened_on"), F.lit(_NO_DAY)).alias("opened")
    added = credits.groupBy("blood_group_id", number, opened).agg(F.sum(cents("units")).alias("_added"))
    stock = batches.select("blood_group_id", number, opened, F.unix_date("expiry_date").alias("day"), "balance").join(
        added, ["blood_group_id", "number", "opened"], "left"
    )
    stock = stock.withColumn("_most", F.coalesce("balance", F.lit(0)) + F.coalesce("_added", F.lit(0)))

    needs = pending.select("request_id", "blood_group_id", "request_date", "required_by_date", urgency_rank().alias("_u"), cents("units_required").alias("units"))
    largest = stock.groupBy("blood_group_id").agg(F.max("_most").alias("_largest"))
    needs = needs.join(F.broadcast(largest), "blood_group_id").where("units <= _largest")
    order = [F.col("_u").asc(), F.col("required_by_date").asc_nulls_first(), F.col("request_id").asc()]
    queue = position_within(needs, ["blood_group_id"], order, "place")
    lengths = queue.groupBy("blood_group_id").agg(F.max("place").alias("place"), F.min("units").alias("_smallest"))
    stock = stock.join(F.broadcast(lengths.drop("place")), "blood_group_id").where("_most >= _smallest")

    start = F.lit(since).cast("date") if since is not None else F.lit(None).cast("date")
    zero = lambda name: F.lit(0).alias(name)
    columns = ["blood_group_id", "kind", "day", "number", "opened", "place", "units"]
    rows = [
        lengths.select("blood_group_id", F.lit(0).alias("kind"), zero("day"), zero("number"), zero("opened"), "place", zero("units")),
        stock.select("blood_group_id", F.lit(1).alias("kind"), "day", "number", "opened", zero("place"), F.coalesce("balance", F.lit(_ABSENT)).alias("units")),
        credits.join(F.broadcast(lengths.select("blood_group_id")), "blood_group_id").select(
            "blood_group_id", F.lit(2).alias("kind"), F.unix_date("day").alias("day"), number, opened, zero("place"), cents("units").alias("units")
        ),
        queue.select(
            "blood_group_id", F.lit(3).alias("kind"), F.unix_date(F.greatest("request_date", start)).alias("day"),
            F.col("request_id").alias("number"), zero("opened"), "place", "units",
        ),
    ]
    rows = [r.select(*[F.col(c).cast("long") for c in columns]) for r in rows]
    events = rows[0].union(rows[1]).union(rows[2]).union(rows[3]).withColumn("_phase", F.least("kind", F.lit(2)))
    by = [F.col(c) for c in ("_phase", "day", "kind")] + [(F.col("opened") != _NO_DAY).asc(), F.col("number").asc()]
    served = fold_by_key(events, ["blood_group_id"], by, _replay_partition, SERVED)
    return served.select(
        "request_id", F.date_from_unix_date("served_day").alias("served_on"), "inventory_id", F.date_from_unix_date("opened_day").alias("opened_on")
    )


def number_opened(batches: DataFrame, blood_inventory: DataFrame) -> DataFrame:
    """Ids for opened batches, after all existing ones and in order of opening: blood_group_id, opened_on and new_id.

    There are at most as many as blood groups times shelf lives, so one task numbers them.
    """
    opened = batches.where("opened_on is not null").select("blood_group_id", "opened_on").distinct()
    top = blood_inventory.agg(F.coalesce(F.max("inventory_id"), F.lit(0)).alias("_top"))
    place = F.row_number().over(Window.orderBy("opened_on", "blood_group_id"))
    return opened.withColumn("_n", place).crossJoin(F.broadcast(top)).select("blood_group_id", "opened_on", (F.col("_top") + F.col("_n")).alias("new_id"))
