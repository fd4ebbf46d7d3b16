"""Ordered lists, queues and top-k reports.

Full-table positions use range partitioning (``global_position``), never a
single-task window; top-k lists keep k rows per partition before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.functions.columns import full_name, group_name, rate_band, status_rank, urgency_rank, whole_percent
from haemoflow.functions.ordering import global_position, position_within, top_k
from haemoflow.operators.listings import search_donors
from haemoflow.operators.reports import request_counts


def queue_order():
    """Serving order of pending requests: urgency, due date (missing first), id."""
    return [urgency_rank().asc(), F.col("required_by_date").asc_nulls_first(), F.col("request_id").asc()]


def pending_queue(blood_request: DataFrame, hospital: DataFrame) -> DataFrame:
    h = hospital.select("hospital_id", F.col("name").alias("hospital_name"), "city")
    p = blood_request.filter(F.col("status") == "Pending").join(h, "hospital_id")
    ranked = global_position(p, queue_order())
    return ranked.select(
        F.col("position").cast("long").alias("position"), "request_id", "hospital_name", "city",
        group_name("blood_group_id").alias("group_name"), "units_required", "urgency", "required_by_date", "request_date",
    )


def request_board(blood_request: DataFrame, as_of) -> DataFrame:
    """Each hospital's requests by status and urgency, with days left and a warning band."""
    ranked = position_within(
        blood_request, ["hospital_id"], [status_rank().asc(), urgency_rank().asc(), F.col("request_id").asc()]
    )
    days = F.datediff(F.col("required_by_date"), F.lit(as_of))
    return ranked.select(
        "hospital_id", F.col("position").cast("int").alias("position"), "request_id",
        group_name("blood_group_id").alias("group_name"), "units_required", "urgency", "status",
        days.cast("int").alias("days_left"),
        F.when(days <= 2, "danger").when(days <= 5, "warn").when(days.isNotNull(), "ok").alias("band"),
        F.when(days <= 0, F.lit("Overdue"))
        .when(days.isNotNull(), F.concat(days.cast("string"), F.lit(" days left")))
        .alias("due_label"),
    )


def top_hospitals(hospital: DataFrame, blood_request: DataFrame, k: int = 5) -> DataFrame:
    counts = request_counts(blood_request)
    j = hospital.select("hospital_id", "name").join(counts, "hospital_id", "left").select(
        "hospital_id", "name",
        F.coalesce("total_requests", F.lit(0)).cast("long").alias("total_requests"),
        F.coalesce("fulfilled", F.lit(0)).cast("long").alias("fulfilled"),
    )
    head = top_k(j, [F.col("total_requests").desc(), F.col("hospital_id").asc()], k, "rank")
    rate = whole_percent("fulfilled", "total_requests")
    return head.select(
        F.col("rank").cast("int").alias("rank"), "hospital_id", "name", "total_requests", "fulfilled",
        rate.alias("rate"), rate_band(rate).alias("band"),
    )


def recent_donations(donations: DataFrame, donor: DataFrame, k: int = 20) -> DataFrame:
    head = _latest_donations(donations, donor, k)
    return head.select(
        F.col("position").cast("int").alias("position"), "donation_id", full_name().alias("donor_name"),
        group_name("blood_group_id").alias("group_name"), "donation_date", "units_donated", "status",
        "donated_at_location",
    )


def recent_decided_requests(blood_request: DataFrame, hospital: DataFrame, k: int = 15) -> DataFrame:
    h = hospital.select("hospital_id", F.col("name").alias("hospital_name"))
    j = blood_request.filter(F.col("status").isNotNull() & (F.col("status") != "Pending")).join(h, "hospital_id")
    head = top_k(j, [F.col("request_date").desc(), F.col("request_id").desc()], k)
    return head.select(
        F.col("position").cast("int").alias("position"), "request_id", "hospital_name",
        group_name("blood_group_id").alias("group_name"), "units_required", "urgency", "status", "request_date",
    )


def _latest(rows: DataFrame, date: str, key: str, k: int) -> DataFrame:
    """The k latest records of a table whose rows may repeat, with their ``position``.

    Repeats share a rank, so every task keeps the rows of its k best ranks and
    only those are moved and freed of repeats.
    """
    order = Window.orderBy(F.col(date).desc(), F.col(key).desc())
    return rows.withColumn("position", F.dense_rank().over(order)).filter(F.col("position") <= k).distinct()


def _latest_donations(donations, donor, k):
    """The k latest donations of existing donors, with donor names."""
    rows = donations.select("donation_id", "donation_date", "donor_id", "blood_group_id", "units_donated", "status", "donated_at_location")
    head = _latest(rows.join(donor.select("donor_id"), "donor_id", "left_semi"), "donation_date", "donation_id", k)
    return head.join(donor.select("donor_id", "first_name", "last_name"), "donor_id")


def _latest_requests(blood_request, hospital, k):
    h = hospital.select("hospital_id", F.col("name").alias("hospital_name"))
    j = blood_request.join(h, "hospital_id")
    return top_k(j, [F.col("request_date").desc(), F.col("request_id").desc()], k)


def recent_activity(donations, donor, blood_request, hospital, k: int = 10) -> DataFrame:
    """The k latest donations and k latest requests as typed activity lines."""
    dn = _latest_donations(donations, donor, k).select(
        F.lit("Donation").alias("type"), F.col("position").cast("int").alias("position"),
        F.col("donation_id").alias("record_id"), F.col("donation_date").alias("activity_date"),
        full_name().alias("actor"), F.col("status").alias("detail"),
    )
    rq = _latest_requests(blood_request, hospital, k).select(
        F.lit("Request").alias("type"), F.col("position").cast("int").alias("position"),
        F.col("request_id").alias("record_id"), F.col("request_date").alias("activity_date"),
        F.col("hospital_name").alias("actor"),
        F.concat(group_name("blood_group_id"), F.lit(" - "), F.col("status")).alias("detail"),
    )
    return dn.unionByName(rq)


def activity_feed(donations, donor, blood_request, hospital, each: int = 3, k: int = 5) -> DataFrame:
    """The latest ``each`` donations plus ``each`` requests, then the latest k of those."""
    dn = _latest_donations(donations, donor, each).select(
        F.lit("donation").alias("type"), F.lit(0).alias("_tie"), F.col("donation_id").alias("record_id"),
        F.col("donation_date").alias("activity_date"), full_name().alias("actor"),
        F.concat(F.col("units_donated").cast("string"), F.lit(" units of "), group_name("blood_group_id")).alias("detail"),
    )
    rq = _latest_requests(blood_request, hospital, each).select(
        F.lit("request").alias("type"), F.lit(1).alias("_tie"), F.col("request_id").alias("record_id"),
        F.col("request_date").alias("activity_date"), F.col("hospital_name").alias("actor"),
        F.concat(
            F.col("units_required").cast("string"), F.lit(" units "), group_name("blood_group_id"),
            F.lit(" — "), F.col("status"),
        ).alias("detail"),
    )
    both = dn.unionByName(rq)
    head = top_k(both, [F.col("activity_date").desc(), F.col("_tie").asc(), F.col("record_id").desc()], k)
    return head.select(
        F.col("position").cast("int").alias("position"), "type", "record_id", "activity_date", "actor", "detail"
    )


def audit_class(action="action"):
    """Class of an audit action by the first matching substring test."""
    a = F.col(action)
    return (
        F.when(a.contains("LOGIN_SUCCESS"), "login")
        .when(a.contains("LOGOUT"), "logout")
        .when(a.contains("FAILED") | a.contains("LOCKED"), "failed")
        .when(a.contains("SIGNUP"), "signup")
        .otherwise("admin")
    )


def audit_trail(audit: DataFrame, user_account: DataFrame, k: int = 50) -> DataFrame:
    """The k latest audit entries with user names and an action class."""
    head = _latest(audit, "created_at", "log_id", k)
    u = user_account.select(F.col("user_id").alias("_uid"), "username", "full_name")
    return head.join(u, head["user_id"] == u["_uid"], "left").select(
        F.col("position").cast("int").alias("position"), "log_id", "created_at", "user_id", "username", "full_name",
        "action", audit_class().alias("class"), "entity_type", "entity_id", "details", "ip_address",
    )


def failed_login_watchlist(user_account: DataFrame, as_of) -> DataFrame:
    f = user_account.filter(F.col("failed_login_count") > 0)
    ranked = global_position(f, [F.col("failed_login_count").desc(), F.col("user_id").asc()])
    return ranked.select(
        F.col("position").cast("long").alias("position"), "user_id", "username", "full_name", "role",
        "failed_login_count", "locked_until",
        F.coalesce(F.col("locked_until") > F.lit(as_of), F.lit(False)).alias("locked_now"),
    )


def best_batch_by_demand(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """For distinct (blood_group_id, units_required) demands, the earliest-expiring batch
    (lowest id on ties) whose ``units_available`` covers the demand.

    Batches are first reduced to one row per (group, balance) -- bounded by
    the decimal domain of a balance, not by the number of batches -- and a
    running minimum over balances in descending order answers every demand
    in one pass: when a demand is reached, exactly the batches with at
    least that balance have been seen.
    """
    best = stock.groupBy("blood_group_id", F.col("units_available").alias("v")).agg(
        F.min(F.struct("expiry_date", "inventory_id", "units_available")).alias("b")
    ).select("blood_group_id", "v", F.lit(0).alias("kind"), "b")
    asks = demands.select(
        "blood_group_id", F.col("units_required").cast(best.schema["v"].dataType).alias("v"), F.lit(1).alias("kind"),
        F.lit(None).cast(best.schema["b"].dataType).alias("b"),
    )
    w = (
        Window.partitionBy("blood_group_id")
        .orderBy(F.col("v").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = best.unionByName(asks).withColumn("best", F.min("b").over(w))
    return swept.filter(F.col("kind") == 1).select(
        "blood_group_id", F.col("v").alias("units_required"), "best"
    )


def candidate_batch(blood_request: DataFrame, blood_inventory: DataFrame, as_of) -> DataFrame:
    """Per pending request, the batch approval would pick on its own (nothing consumed).

    Requests are reduced to distinct (group, units) demands, answered by
    ``best_batch_by_demand`` and joined back to every request.
    """
    pending = blood_request.filter(F.col("status") == "Pending").select("request_id", "blood_group_id", "units_required")
    demands = pending.select("blood_group_id", "units_required").distinct()
    stock = blood_inventory.filter(F.col("expiry_date") > F.lit(as_of)).select(
        "blood_group_id", "inventory_id", "expiry_date", "units_available"
    )
    best = best_batch_by_demand(demands, stock)
    return pending.join(best, ["blood_group_id", "units_required"], "left").select(
        "request_id", F.col("best.inventory_id").alias("inventory_id"), F.col("best.expiry_date").alias("expiry_date"),
        F.col("best.units_available").alias("units_available"),
    )


def donor_search_page(donor: DataFrame, term=None, group_id=None, eligible=None, page: int = 1, size: int = 20) -> DataFrame:
    """One page of matching donors, newest first, with match and page totals."""
    page = max(1, int(page))
    matches = search_donors(donor, term, group_id, eligible).join(
        donor.select("donor_id", "created_at"), "donor_id"
    )
    ranked = top_k(matches, [F.col("created_at").desc_nulls_last(), F.col("donor_id").desc()], page * size)
    totals = matches.agg(F.count(F.lit(1)).cast("long").alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("long").alias("pages")
    )
    on_page = ranked.filter(F.col("position") > (page - 1) * size)
    return on_page.crossJoin(totals).select(
        F.col("position").cast("long").alias("position"), "donor_id", "first_name", "last_name", "phone",
        group_name("blood_group_id").alias("group_name"), "is_eligible", "total", "pages",
    )
