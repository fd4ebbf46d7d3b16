"""Supply pipelines: admitting donations, crediting stock, allocating
stock to requests first-expiry-first-out, and the batch ledger.

Admission and crediting are set-based: the only sequential part of
crediting is a chain over calendar days per blood group, computed on a
table bounded by groups x days.  Allocation is a true sequential fold per
blood group (each choice lowers a balance the next request sees); it runs
as an ordered fold that streams requests through one in-memory index of
the group's batches.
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
from haemoflow.policy import POLICY
from haemoflow.sources.tables import once


# ------------------------------------------------------------------ admission

def admit_donations(donations: DataFrame, donor: DataFrame, cooldown_days: int = POLICY.cooldown_days) -> DataFrame:
    """Decide every attempt: admitted, or refused with the first applying reason.

    State changes only on admission and admission clears the flag for
    good, so a donor's single admitted attempt is the earliest attempt (by
    date, then id) that passes the stored flag and cooldown.  That is a
    per-donor minimum -- a partial aggregate, safe for donors with very
    many attempts -- joined back to the attempts.
    """
    d = donor.select(
        "donor_id", F.lit(True).alias("_known"),
        F.coalesce("is_eligible", F.lit(False)).alias("_flag"), F.col("last_donation_date").alias("_last"),
    )
    att = once(donations, "donation_id", "donor_id", "donation_date").join(d, "donor_id", "left")
    qualifies = (
        F.coalesce("_known", F.lit(False))
        & F.coalesce("_flag", F.lit(False))
        & (F.col("_last").isNull() | (F.datediff("donation_date", "_last") > cooldown_days))
    )
    # The earliest qualifying (date, id) per donor as two hash aggregates
    # (a struct minimum would need a sort-based aggregate over all attempts).
    ok = att.filter(qualifies).select("donor_id", "donation_date", "donation_id")
    first_day = ok.groupBy(F.col("donor_id").alias("_fd")).agg(F.min("donation_date").alias("_d"))
    first = (
        ok.join(first_day, (F.col("donor_id") == F.col("_fd")) & (F.col("donation_date") == F.col("_d")))
        .groupBy("donor_id").agg(F.min("donation_id").alias("_i"), F.min("_d").alias("_d"))
        .select("donor_id", F.struct(F.col("_d").alias("donation_date"), F.col("_i").alias("donation_id")).alias("_adm"))
    )
    j = att.join(first, "donor_id", "left")
    me = F.struct("donation_date", "donation_id")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_donor")
        .when(~F.col("_flag"), "not_eligible")
        .when(F.col("_adm").isNotNull() & (me == F.col("_adm")), F.lit(None))
        .when(F.col("_adm").isNotNull() & (me > F.col("_adm")), "not_eligible")
        .otherwise("cooldown")
    )
    return j.select("donation_id", "donor_id", reason.isNull().alias("admitted"), reason.alias("reason"), "donation_date")


def _cooldown_fold(cooldown: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        donor, last = None, None
        for pdf in batches:
            ids, donors, reasons = [], [], []
            d = pdf["donor_id"].tolist()
            day = pdf["day"].tolist()
            known = pdf["_known"].tolist()
            flag = pdf["_flag"].tolist()
            start = pdf["_last"].tolist()
            for i in range(len(pdf)):
                if d[i] != donor:
                    donor = d[i]
                    last = None if start[i] is None or pd.isna(start[i]) else int(start[i])
                if not known[i]:
                    r = "unknown_donor"
                elif last is None:
                    r = None if flag[i] else "not_eligible"
                else:
                    r = None if day[i] - last > cooldown else "cooldown"
                if r is None and known[i]:
                    last = int(day[i])
                ids.append(int(pdf["donation_id"].iat[i])); donors.append(d[i]); reasons.append(r)
            if ids:
                yield pd.DataFrame({"donation_id": ids, "donor_id": donors, "reason": reasons})

    return run


def admit_with_cooldown(donations: DataFrame, donor: DataFrame, cooldown_days: int = POLICY.cooldown_days) -> DataFrame:
    """Admission when the flag is ignored once a donor has a last date.

    A donor who never gave needs the stored flag; after that, an attempt is
    admitted when it falls more than ``cooldown_days`` after the last
    admitted one, so each decision depends on the earlier ones: an ordered
    fold per donor over its attempts by (date, id).
    """
    epoch = F.lit("1970-01-01").cast("date")
    d = donor.select(
        "donor_id", F.lit(True).alias("_known"), F.coalesce("is_eligible", F.lit(False)).alias("_flag"),
        F.datediff("last_donation_date", epoch).alias("_last"),
    )
    att = once(donations, "donation_id", "donor_id", "donation_date").join(d, "donor_id", "left").select(
        "donation_id", "donor_id", "donation_date", F.datediff("donation_date", epoch).alias("day"),
        F.coalesce("_known", F.lit(False)).alias("_known"), F.coalesce("_flag", F.lit(False)).alias("_flag"), "_last",
    )
    decided = fold_by_key(att, ["donor_id"], [F.col("day").asc(), F.col("donation_id").asc()],
                          _cooldown_fold(cooldown_days), "donation_id long, donor_id long, reason string")
    return decided.join(att.select("donation_id", "donation_date"), "donation_id").select(
        "donation_id", "donor_id", F.col("reason").isNull().alias("admitted"), "reason", "donation_date")


def donor_state_after(donor: DataFrame, decisions: DataFrame) -> DataFrame:
    """Donor rows with last date and flag updated by admitted attempts."""
    adm = decisions.filter("admitted").select("donor_id", F.col("donation_date").alias("_adm_date"))
    j = donor.join(adm, "donor_id", "left")
    return j.select(
        *[F.col(c) for c in donor.columns if c not in ("last_donation_date", "is_eligible")],
        F.coalesce("_adm_date", "last_donation_date").alias("last_donation_date"),
        F.when(F.col("_adm_date").isNotNull(), F.lit(False)).otherwise(F.col("is_eligible")).alias("is_eligible"),
    ).select(*donor.columns)


# ------------------------------------------------------------------ crediting

def _open_chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per group, days not covered by an existing batch, in order: a batch
    opens on the first such day and serves days before its expiry; the next
    uncovered day after that expiry opens the next batch."""
    shelf = int(pdf["shelf"].iloc[0])
    days = sorted(pdf["day"].tolist())
    opened, out = None, []
    for d in days:
        if opened is None or d >= opened + dt.timedelta(days=shelf):
            opened = d
        out.append((d, opened))
    res = pd.DataFrame(out, columns=["day", "opened_on"])
    res.insert(0, "blood_group_id", pdf["blood_group_id"].iloc[0])
    return res


def batch_for_day(postings: DataFrame, blood_inventory: DataFrame, shelf_life_days: int = POLICY.shelf_life_days) -> DataFrame:
    """For each (group, posting day) the batch credited: the lowest-id existing
    batch of the group expiring after the day, else the job-opened batch
    covering the day.

    Both inputs are first reduced to (group, day) and (group, expiry)
    rows, so every table here is bounded by 8 groups x calendar days.
    """
    days = postings.select("blood_group_id", F.col("donation_date").alias("v")).distinct()
    expiries = blood_inventory.groupBy("blood_group_id", F.col("expiry_date").alias("v")).agg(
        F.min("inventory_id").alias("_id")
    ).select("blood_group_id", "v", F.struct(F.col("_id").alias("inventory_id"), F.col("v").alias("expiry_date")).alias("b"))
    rows = expiries.select("blood_group_id", "v", F.lit(1).alias("kind"), "b").unionByName(
        days.select("blood_group_id", "v", F.lit(0).alias("kind"), F.lit(None).cast(expiries.schema["b"].dataType).alias("b"))
    )
    # Descending sweep: when a day is reached, exactly the batches expiring
    # strictly after it have been seen (equal dates sort the day first).
    w = Window.partitionBy("blood_group_id").orderBy(F.col("v").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = rows.withColumn("best", F.min("b").over(w)).filter(F.col("kind") == 0)
    covered = swept.filter(F.col("best").isNotNull()).select(
        "blood_group_id", F.col("v").alias("donation_date"), F.col("best.inventory_id").alias("inventory_id"),
        F.lit(None).cast("date").alias("opened_on"), F.col("best.expiry_date").alias("expiry_date"),
    )
    uncovered = swept.filter(F.col("best").isNull()).select("blood_group_id", F.col("v").alias("day"), F.lit(shelf_life_days).alias("shelf"))
    chain = uncovered.groupBy("blood_group_id").applyInPandas(_open_chain, "blood_group_id long, day date, opened_on date")
    opened = chain.select(
        "blood_group_id", F.col("day").alias("donation_date"), F.lit(None).cast("long").alias("inventory_id"),
        "opened_on", F.date_add("opened_on", shelf_life_days).alias("expiry_date"),
    )
    return covered.unionByName(opened)


def credit_postings(postings: DataFrame, blood_inventory: DataFrame, shelf_life_days: int = POLICY.shelf_life_days) -> DataFrame:
    """Each posting (donation_id, blood_group_id, donation_date, units_donated, ...)
    with the batch it credits: inventory_id (NULL if opened), opened_on, expiry_date."""
    lookup = batch_for_day(postings, blood_inventory, shelf_life_days)
    # The lookup holds at most one row per group and calendar day.
    return postings.join(F.broadcast(lookup), ["blood_group_id", "donation_date"])


def credited_batches(moves: DataFrame, blood_inventory: DataFrame) -> DataFrame:
    """One row per batch that received units, with its new balance."""
    credited = moves.groupBy("blood_group_id", "inventory_id", "opened_on", "expiry_date").agg(
        F.sum("units_donated").alias("credited")
    )
    stored = blood_inventory.select("inventory_id", F.col("units_available").alias("_stored"))
    return credited.join(stored, "inventory_id", "left").select(
        "inventory_id", "blood_group_id", "opened_on", "expiry_date",
        F.col("credited").cast("decimal(18,2)").alias("credited"),
        (F.coalesce("_stored", F.lit(0)) + F.col("credited")).cast("decimal(18,2)").alias("units_available"),
    )


def posted_donations(donations: DataFrame, blood_inventory: DataFrame, shelf_life_days: int = POLICY.shelf_life_days) -> DataFrame:
    """Every donation, once, with the batch it credits."""
    postings = once(donations, "donation_id", "blood_group_id", "donation_date", "units_donated")
    return credit_postings(postings, blood_inventory, shelf_life_days)


def post_donations_to_stock(donations: DataFrame, blood_inventory: DataFrame,
                            shelf_life_days: int = POLICY.shelf_life_days) -> DataFrame:
    """Credit every donation to a batch; one row per batch that received units."""
    return credited_batches(posted_donations(donations, blood_inventory, shelf_life_days), blood_inventory)


def admitted_donations(donations: DataFrame, decisions: DataFrame) -> DataFrame:
    """The admitted donations, once each, with what stock postings need."""
    admitted = donations.join(decisions.filter("admitted").select("donation_id"), "donation_id", "left_semi")
    return once(admitted, "donation_id", "donor_id", "blood_group_id", "donation_date", "units_donated")


def record_donations(donations: DataFrame, decisions: DataFrame, blood_inventory: DataFrame) -> DataFrame:
    """Credit each admitted donation to its batch."""
    return credit_postings(admitted_donations(donations, decisions), blood_inventory)


# ------------------------------------------------------------------ allocation

_ALLOC_SCHEMA = "request_id long, inventory_id long, balance_after_cents long"


def _allocate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive per group: its batches (kind 0, by expiry then id), then its
    requests (kind 1, in queue order)."""
    group = None
    slots_inv: list[int] = []
    slots_bal: list[int] = []
    tree: MaxTree | None = None
    for pdf in batches:
        out_req, out_inv, out_bal = [], [], []
        g = pdf["blood_group_id"].to_numpy()
        kind = pdf["kind"].to_numpy()
        inv = pdf["inventory_id"].to_numpy()
        cents = pdf["cents"].to_numpy()
        rid = pdf["request_id"].to_numpy()
        for i in range(len(pdf)):
            if g[i] != group:
                group, slots_inv, slots_bal, tree = g[i], [], [], None
            if kind[i] == 0:
                slots_inv.append(int(inv[i]))
                slots_bal.append(int(cents[i]))
                continue
            if tree is None:
                tree = MaxTree(slots_bal)
            need = int(cents[i])
            slot = tree.first_at_least(need) if slots_inv else -1
            if slot < 0:
                out_req.append(int(rid[i])); out_inv.append(None); out_bal.append(None)
                continue
            left = tree.value(slot) - need
            tree.set(slot, left)
            out_req.append(int(rid[i])); out_inv.append(slots_inv[slot]); out_bal.append(left)
        if out_req:
            yield pd.DataFrame({
                "request_id": pd.array(out_req, dtype="Int64"),
                "inventory_id": pd.array(out_inv, dtype="Int64"),
                "balance_after_cents": pd.array(out_bal, dtype="Int64"),
            })


def cents(c: str):
    """Units as whole hundredths, exact for decimal(6,2) values."""
    return (F.col(c) * 100).cast("long")


def allocate(pending: DataFrame, blood_inventory: DataFrame, as_of) -> DataFrame:
    """Serve pending requests in queue order from unexpired batches of their group.

    Each request takes its whole amount from the earliest-expiring batch
    (lowest id on ties) whose current balance covers it; that balance drops
    before the next request.  A request larger than every unexpired batch
    of its group can never be served and consumes nothing, so it is
    settled in Spark and never enters the fold.  Returns request_id,
    inventory_id and balance_after (NULL when unserved).
    """
    stock = blood_inventory.filter(F.col("expiry_date") > F.lit(as_of))
    largest = stock.groupBy("blood_group_id").agg(F.max(cents("units_available")).alias("_max"))
    reqs = pending.select(
        "request_id", "blood_group_id", cents("units_required").alias("cents"),
        urgency_rank().alias("_u"), F.col("required_by_date").alias("_due"),
    ).join(largest, "blood_group_id", "left")
    servable = reqs.filter(F.col("cents") <= F.col("_max"))
    hopeless = reqs.filter(F.col("_max").isNull() | (F.col("cents") > F.col("_max"))).select(
        "request_id", F.lit(None).cast("long").alias("inventory_id"), F.lit(None).cast("long").alias("balance_after_cents")
    )
    rows = stock.select(
        "blood_group_id", F.lit(0).alias("kind"), F.col("expiry_date").alias("_e"), F.lit(0).alias("_u"),
        F.lit(None).cast("date").alias("_due"), "inventory_id", cents("units_available").alias("cents"),
        F.lit(0).cast("long").alias("request_id"),  # a NULL would turn the ids into inexact floats in pandas
    ).unionByName(
        servable.select(
            "blood_group_id", F.lit(1).alias("kind"), F.lit(None).cast("date").alias("_e"), "_u", "_due",
            F.lit(0).cast("long").alias("inventory_id"), "cents", "request_id",
        )
    )
    order = [
        F.col("kind").asc(), F.col("_e").asc(), F.col("_u").asc(), F.col("_due").asc_nulls_first(),
        F.col("inventory_id").asc(), F.col("request_id").asc(),
    ]
    served = fold_by_key(rows, ["blood_group_id"], order, _allocate_partition, _ALLOC_SCHEMA)
    return served.unionByName(hopeless).select(
        "request_id", "inventory_id",
        (F.col("balance_after_cents").cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("balance_after"),
    )


def allocate_requests(blood_request: DataFrame, blood_inventory: DataFrame, as_of) -> DataFrame:
    pending = blood_request.filter(F.col("status") == "Pending")
    a = allocate(pending, blood_inventory, as_of)
    return a.select("request_id", F.col("inventory_id").isNotNull().alias("served"), "inventory_id", "balance_after")


def fulfil_requests(blood_request: DataFrame, blood_inventory: DataFrame, as_of,
                    unit_price: str = POLICY.unit_price) -> DataFrame:
    """Allocation decisions with the units provided and the invoice amount."""
    pending = blood_request.filter(F.col("status") == "Pending")
    a = allocate(pending, blood_inventory, as_of)
    served = F.col("inventory_id").isNotNull()
    units = F.when(served, F.col("units_required"))
    return pending.select("request_id", "hospital_id", "units_required").join(a, "request_id").select(
        "request_id", "hospital_id", "inventory_id", units.cast("decimal(6,2)").alias("units_provided"),
        (units * F.lit(unit_price).cast("decimal(6,2)")).cast("decimal(10,2)").alias("amount"), "balance_after",
    )


# ------------------------------------------------------------------ ledger

def stock_ledger(blood_inventory: DataFrame, request_fulfillment: DataFrame) -> DataFrame:
    """Each batch's balance before and after every fulfilment debit, ending at the stored balance."""
    debits = request_fulfillment.join(blood_inventory.select("inventory_id", "units_available"), "inventory_id")
    order = [F.col("fulfilled_at").asc_nulls_first(), F.col("fulfillment_id").asc()]
    w = Window.partitionBy("inventory_id").orderBy(*order)
    # From the last debit backwards, so that each row adds to a running sum instead of summing all that follow.
    back = Window.partitionBy("inventory_id").orderBy(F.col("fulfilled_at").desc_nulls_last(), F.col("fulfillment_id").desc())
    later = F.coalesce(F.sum("units_provided").over(back.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = (F.col("units_available") + later).cast("decimal(18,2)")
    return debits.select(
        "fulfillment_id", "inventory_id", F.row_number().over(w).cast("int").alias("seq"), "fulfilled_at",
        "units_provided", (after + F.col("units_provided")).cast("decimal(18,2)").alias("balance_before"),
        after.alias("balance_after"),
    )
