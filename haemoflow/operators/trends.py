"""How demand and donors develop: requests by month, returning donors, and donors who could help now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.columns import trim_ws
from haemoflow.functions.ordering import position_within
from haemoflow.policy import POLICY


def group_demand_trend(blood_request: DataFrame, request_fulfillment: DataFrame) -> DataFrame:
    """Requests and units per blood group and month, with the share served and the exact median wait in hours.

    A request counts in the month it was made in.  Waits are ranked over the
    whole table, so that no task gathers the requests of a large group.
    """
    served = request_fulfillment.groupBy("request_id").agg(F.min("fulfilled_at").alias("_first"))
    rows = blood_request.select("request_id", "blood_group_id", "request_date", "units_required").join(
        served.withColumn("_served", F.lit(1)), "request_id", "left"
    )
    micros = F.unix_micros("_first") - F.unix_micros(F.col("request_date").cast("timestamp"))
    rows = rows.select("request_id", "blood_group_id", F.trunc("request_date", "month").alias("month"), "units_required", "_served", micros.alias("_wait"))
    group = ["blood_group_id", "month"]
    totals = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("units_required").cast("decimal(18,2)").alias("units_required"),
        (F.count("_served") / F.count(F.lit(1))).alias("served_share"),
        F.count("_wait").alias("_waits"),
    )
    ranked = position_within(rows.where("_wait is not null").select(*group, "_wait", "request_id"), group, [F.col("_wait"), F.col("request_id")], "_place")
    middle = ranked.join(F.broadcast(totals.select(*group, "_waits")), group)  # one row for each group and month
    middle = middle.where((F.col("_place") * 2 >= F.col("_waits")) & (F.col("_place") * 2 <= F.col("_waits") + 2))
    middle = middle.where((F.col("_waits") % 2 == 0) | (F.col("_place") * 2 == F.col("_waits") + 1))
    median = middle.groupBy(*group).agg((F.avg(F.col("_wait") / 3.6e9)).alias("median_wait_hours"))
    return totals.join(median, group, "left").select(*group, "requests", "units_required", "served_share", "median_wait_hours")


def donor_return_rate(donation: DataFrame, cooldown_days: int = POLICY.cooldown_days) -> DataFrame:
    """Per month of first donation, how many donors gave again after the cooldown.

    A donor returned if its last donation is late enough, so two extremes per
    donor tell all, and repeated rows don't matter.
    """
    donors = donation.groupBy("donor_id").agg(F.min("donation_date").alias("_first"), F.max("donation_date").alias("_last"))
    back = F.datediff("_last", "_first") > cooldown_days
    return donors.groupBy(F.trunc("_first", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("donors"), F.count_if(back).alias("returned"), (F.count_if(back) / F.count(F.lit(1))).alias("return_rate")
    )


def local_donor_appeal(blood_request: DataFrame, hospital: DataFrame, donor: DataFrame, as_of, cooldown_days: int = POLICY.cooldown_days) -> DataFrame:
    """Per city and blood group with pending requests: the demand, and the donors of that city and group who may give now.

    A donor's city is what follows the last comma of the address.  Cities
    compare in lower case without outer white space; a blank one matches none.
    """
    city = lambda c: F.nullif(F.lower(trim_ws(c)), F.lit(""))
    where = hospital.select("hospital_id", city(F.col("city")).alias("city"))
    need = blood_request.where("status = 'Pending'").join(where, "hospital_id").groupBy("city", "blood_group_id").agg(
        F.count(F.lit(1)).alias("pending_requests"), F.sum("units_required").cast("decimal(18,2)").alias("pending_units")
    )
    rested = F.col("last_donation_date").isNull() | (F.datediff(F.lit(as_of), "last_donation_date") > cooldown_days)
    ready = donor.where(F.col("is_eligible") & rested).groupBy(city(F.substring_index("address", ",", -1)).alias("city"), "blood_group_id").agg(
        F.count(F.lit(1)).alias("callable_donors")
    )
    rows = need.join(ready, ["city", "blood_group_id"], "left")
    return rows.select("city", "blood_group_id", "pending_requests", "pending_units", F.coalesce("callable_donors", F.lit(0)).alias("callable_donors"))
