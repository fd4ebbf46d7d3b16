"""Appointment changes: donor bookings and cancellations, and completing
visits at a hospital with the donation they record.

Bookings depend on earlier commands for the same donor and date (the
unique key includes the status), so they run as an ordered fold per
(donor, date); everything else is joins and per-key minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.columns import ci_ai
from haemoflow.functions.fold import fold_by_key
from haemoflow.functions.ordering import global_position
from haemoflow.operators.supply import credit_postings

_FOLD_OUT = "seq long, appointment_id long, status string, reason string"


def _booking_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key = None
    status_of: dict[int, str] = {}
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            k = (r.donor_id, r.scheduled_date)
            if k != key:
                key, status_of = k, {}
            present = set(status_of.values())
            if r.kind == "existing":
                status_of[int(r.appointment_id)] = r.status
            elif r.kind == "book":
                if "Scheduled" in present:
                    out.append((r.seq, None, None, "duplicate_booking"))
                else:
                    status_of[-int(r.seq)] = "Scheduled"
                    out.append((r.seq, -int(r.seq), "Scheduled", None))
            else:
                a = int(r.appointment_id)
                if status_of.get(a) != "Scheduled":
                    out.append((r.seq, a, None, "not_scheduled"))
                elif "Cancelled" in present:
                    out.append((r.seq, a, None, "duplicate_cancel"))
                else:
                    status_of[a] = "Cancelled"
                    out.append((r.seq, a, "Cancelled", None))
        if out:
            yield pd.DataFrame(out, columns=["seq", "appointment_id", "status", "reason"]).astype(
                {"seq": "int64", "appointment_id": "Int64"})


def apply_bookings(appointment: DataFrame, donor: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``bookings`` (seq, kind 'book'/'cancel', donor_id, appointment_id,
    scheduled_date, time_slot, location, notes) to the appointment table.

    Books only for donors whose flag is true; (donor, date, status) stays
    unique, so a second cancellation for one date is refused and the
    booking stays Scheduled.  A donor cancels only its own Scheduled rows.
    Returns (new appointment table, refused commands with reasons).
    """
    flags = donor.select("donor_id", F.col("is_eligible").alias("_flag"))
    books = bookings.filter(F.col("kind") == "book").join(flags, "donor_id", "left")
    refused = [
        books.join(donor.select("donor_id"), "donor_id", "left_anti").select("seq", F.lit("unknown_donor").alias("reason")),
        books.join(donor.select("donor_id"), "donor_id", "left_semi")
        .filter(~F.coalesce("_flag", F.lit(False))).select("seq", F.lit("not_eligible").alias("reason")),
    ]
    books = books.filter(F.coalesce("_flag", F.lit(False)))
    target = appointment.select(F.col("appointment_id"), F.col("donor_id").alias("_owner"), "scheduled_date")
    cancels = bookings.filter(F.col("kind") == "cancel").drop("scheduled_date").join(target, "appointment_id", "left")
    refused.append(cancels.filter(~F.col("donor_id").eqNullSafe(F.col("_owner"))).select(
        "seq", F.when(F.col("_owner").isNull(), "not_found").otherwise("not_owner").alias("reason")))
    cancels = cancels.filter(F.col("donor_id").eqNullSafe(F.col("_owner")))
    cols = ["donor_id", "scheduled_date", "kind", "seq", "appointment_id", "status"]
    commands = books.select("donor_id", "scheduled_date", "kind", "seq", F.lit(0).cast("long").alias("appointment_id"),
                            F.lit(None).cast("string").alias("status")).unionByName(
        cancels.select("donor_id", "scheduled_date", "kind", "seq", "appointment_id", F.lit(None).cast("string").alias("status")))
    touched = commands.select("donor_id", "scheduled_date").distinct()
    existing = appointment.join(touched, ["donor_id", "scheduled_date"], "left_semi").select(
        "donor_id", "scheduled_date", F.lit("existing").alias("kind"), F.lit(-1).cast("long").alias("seq"),
        "appointment_id", "status")
    rows = existing.select(*cols).unionByName(commands.select(*cols))
    rank = F.when(F.col("kind") == "existing", 0).otherwise(1)
    decided = fold_by_key(rows.withColumn("_r", rank), ["donor_id", "scheduled_date"],
                          [F.col("_r").asc(), F.col("seq").asc(), F.col("appointment_id").asc()],
                          _booking_fold, _FOLD_OUT)
    refused.append(decided.filter(F.col("reason").isNotNull()).select("seq", "reason"))
    ok = decided.filter(F.col("reason").isNull())
    cancelled = ok.filter(F.col("status") == "Cancelled").select("appointment_id", F.lit(True).alias("_cancel"))
    updated = appointment.join(cancelled, "appointment_id", "left").select(*[
        F.when(F.col("_cancel"), F.lit("Cancelled")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
        for c in appointment.columns])
    new = ok.filter(F.col("status") == "Scheduled").select("seq").join(bookings, "seq")
    top = appointment.agg(F.coalesce(F.max("appointment_id"), F.lit(0)).alias("_top"))
    new = global_position(new, [F.col("seq").asc()], "_pos").crossJoin(top)
    created = new.select(*[
        (F.col("_top") + F.col("_pos")).alias(c) if c == "appointment_id" else
        F.lit("Scheduled").alias(c) if c == "status" else
        (F.col(c) if c in new.columns else F.lit(None)).cast(appointment.schema[c].dataType).alias(c)
        for c in appointment.columns])
    return updated.unionByName(created), reduce_union(refused)


def reduce_union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complete_appointments(tables: dict[str, DataFrame], visits: DataFrame) -> dict[str, DataFrame]:
    """Complete Scheduled appointments at the visiting hospital and record a donation for each.

    ``visits``: seq, appointment_id, hospital_id, visit_date, units_donated,
    weight, blood_pressure, hemoglobin_level, actor_id.  Hospital entry
    checks only the donor's flag; the appointment change and the donation
    happen together or not at all.  The first visit per appointment and per
    donor (by seq) counts.  Returns the new appointment and donor tables,
    the new donations, their stock credits and the refusals.
    """
    appt, donor, hosp = tables["appointment"], tables["donor"], tables["hospital"]
    a = appt.select("appointment_id", "donor_id", F.col("status").alias("_status"), "location")
    h = hosp.select("hospital_id", F.col("name").alias("_hname"))
    v = visits.join(a, "appointment_id", "left").join(h, "hospital_id", "left").join(
        donor.select("donor_id", F.col("is_eligible").alias("_flag"), "blood_group_id"), "donor_id", "left")
    here = (F.col("_status") == "Scheduled") & (ci_ai(F.col("location")) == ci_ai(F.col("_hname")))
    reason = (F.when(F.col("donor_id").isNull(), "not_found")
              .when(~F.coalesce(here, F.lit(False)), "not_scheduled_here")
              .when(~F.coalesce("_flag", F.lit(False)), "not_eligible"))
    v = v.withColumn("_why", reason)
    first_appt = v.filter(F.col("_why").isNull()).groupBy("appointment_id").agg(F.min("seq").alias("_fa"))
    first_donor = v.filter(F.col("_why").isNull()).groupBy("donor_id").agg(F.min("seq").alias("_fd"))
    v = v.join(first_appt, "appointment_id", "left").join(first_donor, "donor_id", "left").withColumn(
        "_why", F.coalesce(F.col("_why"),
                           F.when(F.col("seq") != F.col("_fa"), "duplicate_visit"),
                           F.when(F.col("seq") != F.col("_fd"), "not_eligible")))
    refused = v.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    ok = v.filter(F.col("_why").isNull())
    done = ok.select("appointment_id", F.lit(True).alias("_done"))
    new_appt = appt.join(done, "appointment_id", "left").select(*[
        F.when(F.col("_done"), F.lit("Completed")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
        for c in appt.columns])
    top = tables["donation"].agg(F.coalesce(F.max("donation_id"), F.lit(0)).alias("_top"))
    numbered = global_position(ok, [F.col("seq").asc()], "_pos").crossJoin(top)
    dschema = tables["donation"].schema
    donations = numbered.select(*[
        (F.col("_top") + F.col("_pos")).alias(f.name) if f.name == "donation_id" else
        F.col("visit_date").alias(f.name) if f.name == "donation_date" else
        F.col("actor_id").alias(f.name) if f.name == "phlebotomist_id" else
        F.col("_hname").alias(f.name) if f.name == "donated_at_location" else
        F.lit("Collected").alias(f.name) if f.name == "status" else
        F.lit("Whole Blood").alias(f.name) if f.name == "donation_type" else
        (F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dschema.fields])
    admitted = donations.select("donor_id", F.col("donation_date").alias("_d"))
    new_donor = donor.join(admitted, "donor_id", "left").select(*[
        F.coalesce("_d", "last_donation_date").alias(c) if c == "last_donation_date" else
        F.when(F.col("_d").isNotNull(), F.lit(False)).otherwise(F.col("is_eligible")).alias(c) if c == "is_eligible" else
        F.col(c) for c in donor.columns])
    credits = credit_postings(donations.select("donation_id", "blood_group_id", "donation_date", "units_donated"),
                              tables["blood_inventory"])
    return {"appointment": new_appt, "donor": new_donor, "donation": donations, "credits": credits, "refused": refused}
