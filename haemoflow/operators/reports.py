"""Aggregate reports: stock, demand, dashboard and report-page figures.

Every aggregate is planned as a partial (map-side) plus final hash
aggregate, and is computed before any join with a dimension, so the
shuffles carry one row per group and task rather than raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.functions.columns import (
    ci_ai,
    group_name,
    rate_band,
    sum_or_zero,
    whole_percent,
)
from haemoflow.policy import GROUP_NAMES, POLICY
from haemoflow.sources.tables import once


def group_codes(spark: SparkSession) -> DataFrame:
    """The eight blood groups as a tiny dimension (always 8 rows)."""
    return spark.range(1, len(GROUP_NAMES) + 1).select(
        F.col("id").alias("blood_group_id"), group_name("id").alias("group_name")
    )


def _per_group(spark: SparkSession, agg: DataFrame) -> DataFrame:
    """Left-join a per-group aggregate onto all eight groups (8 x 8 rows)."""
    return F.broadcast(group_codes(spark)).join(agg, "blood_group_id", "left")


def blood_stock(blood_inventory: DataFrame) -> DataFrame:
    """Per group: total units over every batch (expired and empty included) and earliest expiry."""
    spark = blood_inventory.sparkSession
    agg = blood_inventory.groupBy("blood_group_id").agg(
        F.sum("units_available").alias("total_units"), F.min("expiry_date").alias("earliest_expiry")
    )
    return _per_group(spark, agg).select(
        "blood_group_id",
        "group_name",
        F.coalesce("total_units", F.lit(0)).cast("decimal(16,2)").alias("total_units"),
        F.col("earliest_expiry").cast("date").alias("earliest_expiry"),
    )


def stock_levels(stock: DataFrame, page_bounds=(3, 7), dashboard_bounds=(5, 15)) -> DataFrame:
    """Band each group's total as Critical, Low or Good under both pages' inclusive bounds."""

    def band(bounds):
        low, mid = bounds
        u = F.col("total_units")
        return F.when(u <= low, "Critical").when(u <= mid, "Low").otherwise("Good")

    return stock.select(
        "blood_group_id",
        "group_name",
        "total_units",
        band(page_bounds).alias("page_level"),
        band(dashboard_bounds).alias("dashboard_level"),
        (F.col("total_units") <= dashboard_bounds[0]).alias("alert"),
    )


def _count(df: DataFrame, cond=None):
    return (F.count_if(cond) if cond is not None else F.count(F.lit(1))).cast("long")


def dashboard_kpis(donor, blood_request, hospital, donation_camp, invoice) -> DataFrame:
    """One row of headline numbers; each table is reduced to one row before the cross join of singletons."""
    d = donor.agg(_count(donor).alias("donors"))
    r = blood_request.agg(_count(blood_request, F.col("status") == "Pending").alias("pending_requests"))
    h = hospital.agg(_count(hospital).alias("hospitals"))
    c = donation_camp.agg(
        _count(donation_camp, F.col("status").isin("Upcoming", "Ongoing")).alias("active_camps")
    )
    i = invoice.agg(
        sum_or_zero(F.when(F.col("status") == "Paid", F.col("amount"))).cast("decimal(20,2)").alias("revenue"),
        sum_or_zero(F.when(F.col("status") == "Pending", F.col("amount")))
        .cast("decimal(20,2)")
        .alias("outstanding"),
    )
    return d.crossJoin(r).crossJoin(h).crossJoin(c).crossJoin(i)


def report_summary(donations: DataFrame, blood_request: DataFrame, donor: DataFrame) -> DataFrame:
    """Approved donations and units, all requests and all donors, in one row."""
    approved = F.col("status") == "Approved"
    a = once(donations, "donation_id", "status", "units_donated").agg(
        F.count_if(approved).cast("long").alias("approved_donations"),
        sum_or_zero(F.when(approved, F.col("units_donated"))).cast("decimal(14,2)").alias("approved_units"),
    )
    r = blood_request.agg(F.count(F.lit(1)).cast("long").alias("total_requests"))
    d = donor.agg(F.count(F.lit(1)).cast("long").alias("donors"))
    return a.crossJoin(r).crossJoin(d).select("approved_donations", "total_requests", "approved_units", "donors")


def donations_by_group(donations: DataFrame) -> DataFrame:
    """Approved donations and units per donation group; units stay NULL for a group with none."""
    spark = donations.sparkSession
    agg = (
        once(donations.filter(F.col("status") == "Approved"), "donation_id", "blood_group_id", "units_donated")
        .groupBy("blood_group_id")
        .agg(F.count(F.lit(1)).alias("donations"), F.sum("units_donated").alias("units"))
    )
    return _per_group(spark, agg).select(
        "blood_group_id",
        "group_name",
        F.coalesce("donations", F.lit(0)).cast("long").alias("donations"),
        F.col("units").cast("decimal(14,2)").alias("units"),
    )


def requests_by_status(blood_request: DataFrame) -> DataFrame:
    return blood_request.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def trend_start(as_of) -> F.Column:
    """as_of minus six calendar months, clamped to the month's last day."""
    return F.add_months(F.lit(as_of), -6)


def monthly_trend(donations: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Approved donations per calendar month from as_of minus ``months`` months, with no upper bound."""
    monthly = (
        once(
            donations.filter(
                (F.col("status") == "Approved") & (F.col("donation_date") >= F.add_months(F.lit(as_of), -months))
            ),
            "donation_id", "donation_date", "units_donated",
        )
        .groupBy(F.trunc("donation_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("donations"), F.sum("units_donated").alias("units"))
    )
    # At most one row per calendar month: the window runs over a bounded set.
    w = F.row_number().over(Window.orderBy("month"))
    return monthly.select(
        F.date_format("month", "MMM yyyy").alias("month_label"),
        w.cast("int").alias("position"),
        F.col("donations").cast("long").alias("donations"),
        F.col("units").cast("decimal(14,2)").alias("units"),
    )


def request_counts(blood_request: DataFrame) -> DataFrame:
    """Per hospital_id: all requests and Fulfilled ones."""
    return blood_request.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "Fulfilled").alias("fulfilled"),
    )


def hospital_scorecard(hospital: DataFrame, blood_request: DataFrame) -> DataFrame:
    """Every hospital's totals, whole-percent fulfilment rate and band (no band without requests)."""
    counts = request_counts(blood_request)
    j = hospital.select("hospital_id", "name").join(counts, "hospital_id", "left")
    total = F.coalesce("total_requests", F.lit(0)).cast("long")
    fulfilled = F.coalesce("fulfilled", F.lit(0)).cast("long")
    rate = whole_percent(fulfilled, total)
    return j.select(
        "hospital_id",
        "name",
        total.alias("total_requests"),
        fulfilled.alias("fulfilled"),
        rate.alias("rate"),
        F.when(total > 0, rate_band(rate)).alias("band"),
    )


def hospital_request_kpis(blood_request: DataFrame) -> DataFrame:
    pending = F.col("status") == "Pending"
    return blood_request.groupBy("hospital_id").agg(
        F.count_if(pending).cast("long").alias("pending"),
        F.count_if(F.col("status") == "Fulfilled").cast("long").alias("fulfilled"),
        F.count_if(pending & (F.col("urgency") == "Critical")).cast("long").alias("critical_pending"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def billing_summary(invoice: DataFrame) -> DataFrame:
    """Per hospital: invoices, Pending and Paid amounts (Overdue in neither)."""
    return invoice.groupBy("hospital_id").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        sum_or_zero(F.when(F.col("status") == "Pending", F.col("amount"))).cast("decimal(20,2)").alias("pending_amount"),
        sum_or_zero(F.when(F.col("status") == "Paid", F.col("amount"))).cast("decimal(20,2)").alias("paid_amount"),
    )


def donor_totals(donor: DataFrame, donations: DataFrame, appointment: DataFrame) -> DataFrame:
    """Per donor: donations and units in any status, and Scheduled appointments."""
    d = once(donations, "donation_id", "donor_id", "units_donated").groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("donations"), F.sum("units_donated").alias("units")
    )
    a = (
        appointment.filter(F.col("status") == "Scheduled")
        .groupBy("donor_id")
        .agg(F.count(F.lit(1)).alias("scheduled_appointments"))
    )
    return (
        donor.select("donor_id")
        .join(d, "donor_id", "left")
        .join(a, "donor_id", "left")
        .select(
            "donor_id",
            F.coalesce("donations", F.lit(0)).cast("long").alias("donations"),
            F.coalesce("units", F.lit(0)).cast("decimal(14,2)").alias("units"),
            F.coalesce("scheduled_appointments", F.lit(0)).cast("long").alias("scheduled_appointments"),
        )
    )


def ngo_impact(ngo: DataFrame, donation_camp: DataFrame) -> DataFrame:
    """Per NGO: upcoming, completed and all camps; donors and units over all of them."""
    c = donation_camp.groupBy("ngo_id").agg(
        F.count_if(F.col("status") == "Upcoming").alias("upcoming"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count(F.lit(1)).alias("camps"),
        F.sum(F.coalesce("actual_donors", F.lit(0))).alias("donors"),
        F.sum(F.coalesce("units_collected", F.lit(0))).alias("units"),
    )
    return ngo.select("ngo_id").join(c, "ngo_id", "left").select(
        "ngo_id",
        *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in ("upcoming", "completed", "camps", "donors")],
        F.coalesce("units", F.lit(0)).cast("decimal(16,2)").alias("units"),
    )


def demand_vs_stock(blood_request: DataFrame, blood_inventory: DataFrame, as_of) -> DataFrame:
    """Pending demand against unexpired stock per group, with the shortfall."""
    spark = blood_request.sparkSession
    demand = (
        blood_request.filter(F.col("status") == "Pending")
        .groupBy("blood_group_id")
        .agg(F.count(F.lit(1)).alias("pending_requests"), F.sum("units_required").alias("pending_units"))
    )
    supply = (
        blood_inventory.filter(F.col("expiry_date") > F.lit(as_of))
        .groupBy("blood_group_id")
        .agg(F.sum("units_available").alias("usable_units"))
    )
    j = _per_group(spark, demand).join(F.broadcast(supply), "blood_group_id", "left")
    pu = F.coalesce("pending_units", F.lit(0)).cast("decimal(18,2)")
    uu = F.coalesce("usable_units", F.lit(0)).cast("decimal(18,2)")
    return j.select(
        "blood_group_id",
        "group_name",
        F.coalesce("pending_requests", F.lit(0)).cast("long").alias("pending_requests"),
        pu.alias("pending_units"),
        uu.alias("usable_units"),
        F.greatest(F.lit(0).cast("decimal(18,2)"), pu - uu).cast("decimal(18,2)").alias("shortfall"),
    )


def expiring_stock(blood_inventory: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Non-empty batches expiring within ``days`` after as_of, per group."""
    a = F.lit(as_of)
    return (
        blood_inventory.filter(
            (F.col("units_available") > 0)
            & (F.col("expiry_date") > a)
            & (F.col("expiry_date") <= F.date_add(a, days))
        )
        .groupBy("blood_group_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("batches"),
            F.sum("units_available").cast("decimal(18,2)").alias("units"),
            F.min("expiry_date").alias("earliest_expiry"),
        )
        .select("blood_group_id", group_name("blood_group_id").alias("group_name"), "batches", "units", "earliest_expiry")
    )


def report_chart_series(donations: DataFrame, blood_inventory: DataFrame, blood_request: DataFrame, as_of) -> DataFrame:
    """The report page's four chart series as parallel label and value arrays.

    Each series is reduced to a handful of rows first (eight groups, the
    status values, at most one row per month) and only then collected into
    arrays, so no array grows with the data.
    """
    spark = donations.sparkSession
    dec = "decimal(18,2)"
    stock = blood_stock(blood_inventory).select(
        F.lit("stock_units").alias("series"), F.col("blood_group_id").alias("ord"),
        F.col("group_name").alias("label"), F.col("total_units").cast(dec).alias("val"),
    )
    by_group = donations_by_group(donations).select(
        F.lit("donations_by_group").alias("series"), F.col("blood_group_id").alias("ord"),
        F.col("group_name").alias("label"), F.coalesce("units", F.lit(0)).cast(dec).alias("val"),
    )
    statuses = requests_by_status(blood_request)
    by_status = statuses.select(
        F.lit("requests_by_status").alias("series"),
        F.dense_rank().over(
            Window.orderBy(F.col("status").asc_nulls_first())
        ).cast("long").alias("ord"),
        F.coalesce("status", F.lit("NULL")).alias("label"),
        F.col("requests").cast(dec).alias("val"),
    )
    trend = monthly_trend(donations, as_of).select(
        F.lit("monthly_trend").alias("series"), F.col("position").cast("long").alias("ord"),
        F.col("month_label").alias("label"), F.col("units").cast(dec).alias("val"),
    )
    rows = stock.unionByName(by_group).unionByName(by_status).unionByName(trend)
    packed = rows.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("ord", "label", "val"))).alias("p"))
    return packed.select(
        "series",
        F.transform("p", lambda x: x["label"]).alias("labels"),
        F.transform("p", lambda x: x["val"]).alias("vals"),
    )


def turnaround_quantiles(blood_request: DataFrame, request_fulfillment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of hours from request day to fulfilment, per urgency.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    shuffle carries sketches, not hours; its rank error is 1/accuracy.
    """
    j = request_fulfillment.filter(F.col("fulfilled_at").isNotNull()).select("request_id", "fulfilled_at").join(
        blood_request.select("request_id", "request_date", "urgency"), "request_id"
    )
    hours = (
        F.unix_micros(F.col("fulfilled_at")) - F.unix_micros(F.to_timestamp(F.col("request_date")))
    ).cast("double") / 3.6e9
    q = j.groupBy("urgency").agg(
        F.count(F.lit(1)).cast("long").alias("fulfilments"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("urgency", "fulfilments", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def approx_distinct_clients(audit: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact entries and approximately distinct client addresses.

    Uses a DataSketches HLL sketch per day (partial aggregation, so only
    sketches cross the shuffle).  Small days are counted exactly from the
    sketch's coupon list; large ones carry about 1.04 / sqrt(2^lg_config_k)
    relative standard error (0.8% at the default).
    """
    return once(audit, "log_id", "created_at", "ip_address").groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_address", lg_config_k)).cast("long").alias("clients"),
    )


def expired_stock_by_month(blood_inventory: DataFrame, as_of) -> DataFrame:
    """Units lost to expiry: batches that expired on or before as_of with units left,
    per blood group and month of expiry."""
    lost = blood_inventory.filter((F.col("expiry_date") <= F.lit(as_of)) & (F.col("units_available") > 0))
    return lost.groupBy("blood_group_id", F.date_format("expiry_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.sum("units_available").cast("decimal(18,2)").alias("units"),
    ).select("blood_group_id", group_name("blood_group_id").alias("group_name"), "month", "batches", "units")
