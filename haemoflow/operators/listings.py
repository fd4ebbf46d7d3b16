"""Joined listings: histories, profiles, ledgers, rosters and directories.

Joins are equi-joins on ids (or on a case- and accent-insensitive text
key); adaptive execution broadcasts a side only when its measured size is
under the threshold and otherwise keeps a sort-merge join, splitting
skewed partitions.  Child tables are aggregated before they meet their
parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haemoflow.functions.columns import ci_ai, full_name, group_name, is_blank, zero_pad
from haemoflow.functions.ordering import global_position, top_k
from haemoflow.functions.text import fold
from haemoflow.policy import POLICY
from haemoflow.sources.tables import once


def donor_history(donor: DataFrame, donations: DataFrame) -> DataFrame:
    """Each donation with its donor's name and the donor's current group."""
    d = donor.select("donor_id", "first_name", "last_name", F.col("blood_group_id").alias("donor_group"))
    dons = once(donations, "donation_id", "donor_id", "donation_date", "units_donated", "status", "donated_at_location")
    return dons.join(d, "donor_id").select(
        "donation_id",
        "donor_id",
        full_name().alias("donor_name"),
        group_name("donor_group").alias("group_name"),
        "donation_date",
        "units_donated",
        "status",
        "donated_at_location",
    )


def _sorted_list(df: DataFrame, owner: str, sort_keys: list[str], fields: list) -> DataFrame:
    """One row per owner with its rows as an array, newest first by ``sort_keys``."""
    packed = F.struct(*[F.col(k).alias(f"_s{i}") for i, k in enumerate(sort_keys)], *fields)
    return df.groupBy(owner).agg(F.sort_array(F.collect_list(packed), asc=False).alias("_l"))


def donor_profile(donor: DataFrame, donations: DataFrame, appointment: DataFrame) -> DataFrame:
    """Each donor with donations and appointments as nested lists, newest first."""
    dons = _sorted_list(
        once(donations, "donation_id", "donor_id", "donation_date", "units_donated", "status", "blood_group_id"),
        "donor_id",
        ["donation_date", "donation_id"],
        ["donation_id", "donation_date", "units_donated", "status", group_name("blood_group_id").alias("group_name")],
    ).select(
        "donor_id",
        F.transform(
            "_l",
            lambda x: F.struct(
                x["donation_id"].alias("donation_id"),
                x["donation_date"].alias("donation_date"),
                x["units_donated"].alias("units_donated"),
                x["status"].alias("status"),
                x["group_name"].alias("group_name"),
            ),
        ).alias("donations"),
    )
    apps = _sorted_list(
        appointment,
        "donor_id",
        ["scheduled_date", "appointment_id"],
        ["appointment_id", "scheduled_date", "time_slot", "status", "location"],
    ).select(
        "donor_id",
        F.transform(
            "_l",
            lambda x: F.struct(
                x["appointment_id"].alias("appointment_id"),
                x["scheduled_date"].alias("scheduled_date"),
                x["time_slot"].alias("time_slot"),
                x["status"].alias("status"),
                x["location"].alias("location"),
            ),
        ).alias("appointments"),
    )
    j = donor.select("donor_id", "blood_group_id").join(dons, "donor_id", "left").join(apps, "donor_id", "left")
    dt = dons.schema["donations"].dataType
    at = apps.schema["appointments"].dataType
    assert isinstance(dt, ArrayType) and isinstance(at, ArrayType)
    return j.select(
        "donor_id",
        group_name("blood_group_id").alias("group_name"),
        F.coalesce("donations", F.array().cast(dt)).alias("donations"),
        F.coalesce("appointments", F.array().cast(at)).alias("appointments"),
    )


def _organizer(camps: DataFrame, ngo: DataFrame, hospital: DataFrame) -> DataFrame:
    n = ngo.select(F.col("ngo_id").alias("_nid"), F.col("name").alias("_ngo_name"))
    h = hospital.select(F.col("hospital_id").alias("_hid"), F.col("name").alias("_hosp_name"))
    return (
        camps.join(n, camps["ngo_id"] == n["_nid"], "left")
        .join(h, camps["hospital_id"] == h["_hid"], "left")
        .withColumn("organizer", F.coalesce("_ngo_name", "_hosp_name", F.lit("Self-organized")))
    )


def camp_listing(donation_camp: DataFrame, ngo: DataFrame, hospital: DataFrame, past_limit: int = 20) -> DataFrame:
    """Active camps by date (all of them) and the latest past camps, with organiser names."""
    j = _organizer(donation_camp, ngo, hospital)
    cols = ["camp_id", "name", "camp_date", "status", "organizer"]
    active = global_position(
        j.filter(F.col("status").isin("Upcoming", "Ongoing")).select(
            *cols, F.coalesce("_ngo_name", F.lit("")).alias("ngo_name")
        ),
        [F.col("camp_date").asc(), F.col("camp_id").asc()],
    )
    past = top_k(
        j.filter(F.col("status").isin("Completed", "Cancelled")).select(*cols, F.lit(None).cast("string").alias("ngo_name")),
        [F.col("camp_date").desc(), F.col("camp_id").desc()],
        past_limit,
    )
    out = ["phase", F.col("position").cast("int").alias("position"), *cols, "ngo_name"]
    return active.withColumn("phase", F.lit("active")).select(*out).unionByName(
        past.withColumn("phase", F.lit("past")).select(*out)
    )


def ngo_camps(ngo: DataFrame, donation_camp: DataFrame, hospital: DataFrame) -> DataFrame:
    """Each NGO's camps with the partner hospital's name ('' when none)."""
    h = hospital.select(F.col("hospital_id").alias("_hid"), F.col("name").alias("_hname"))
    c = donation_camp.join(ngo.select("ngo_id"), "ngo_id", "left_semi")
    return c.join(h, c["hospital_id"] == h["_hid"], "left").select(
        "ngo_id", "camp_id", "name", "camp_date", "status", "actual_donors", "units_collected",
        F.coalesce("_hname", F.lit("")).alias("hospital_name"),
    )


def invoice_ledger(invoice: DataFrame, request_fulfillment: DataFrame, blood_request: DataFrame) -> DataFrame:
    """Invoices with fulfilment, request and group details, a label and whether payable."""
    f = request_fulfillment.select("fulfillment_id", "request_id", "units_provided", "fulfilled_at", "transport_mode")
    r = blood_request.select("request_id", "blood_group_id")
    j = invoice.join(f, "fulfillment_id").join(r, "request_id")
    return j.select(
        "invoice_id",
        F.concat(F.lit("#INV-"), zero_pad("invoice_id", 4)).alias("label"),
        "hospital_id", "amount", "status", "issued_date", "units_provided", "fulfilled_at", "transport_mode",
        "request_id",
        group_name("blood_group_id").alias("group_name"),
        F.coalesce(F.col("status").isin("Pending", "Overdue"), F.lit(False)).alias("payable"),
    )


def user_directory(user_account: DataFrame, donor: DataFrame, hospital: DataFrame, ngo: DataFrame, as_of) -> DataFrame:
    """Accounts with linked entity ids (one row per combination) and their state."""
    d = donor.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_du"), "donor_id")
    h = hospital.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_hu"), "hospital_id")
    n = ngo.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_nu"), "ngo_id")
    u = user_account
    j = (
        u.join(d, u["user_id"] == d["_du"], "left")
        .join(h, u["user_id"] == h["_hu"], "left")
        .join(n, u["user_id"] == n["_nu"], "left")
    )
    state = (
        F.when(F.col("locked_until") > F.lit(as_of), "Locked")
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), "Disabled")
        .otherwise("Active")
    )
    return j.select(
        "user_id", "username", "full_name", "role", "email", "donor_id", "hospital_id", "ngo_id",
        state.alias("state"), "locked_until",
    )


def account_summary(directory: DataFrame, as_of) -> DataFrame:
    """Totals over directory rows: all, by role, and locked now."""
    role = F.col("role")
    return directory.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(role == "Donor").cast("long").alias("donors"),
        F.count_if(role == "Hospital").cast("long").alias("hospitals"),
        F.count_if(role == "NGO").cast("long").alias("ngos"),
        F.count_if(F.col("locked_until") > F.lit(as_of)).cast("long").alias("locked"),
    )


def daily_roster(appointment: DataFrame, donor: DataFrame, as_of, site: str = POLICY.main_site) -> DataFrame:
    """One day's appointments at one site, any status, with donor details, by time slot."""
    day = appointment.filter((F.col("scheduled_date") == F.lit(as_of)) & (ci_ai("location") == ci_ai(F.lit(site))))
    d = donor.select("donor_id", "first_name", "last_name", "phone", "blood_group_id")
    j = day.join(d, "donor_id").select(
        "appointment_id", "donor_id", full_name().alias("donor_name"), "phone",
        group_name("blood_group_id").alias("group_name"), "time_slot", "status",
    )
    ranked = global_position(j, [F.col("time_slot").asc_nulls_first(), F.col("appointment_id").asc()])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "appointment_id", "donor_id", "donor_name", "phone", "group_name", "time_slot", "status",
    )


def roster_summary(appointment: DataFrame, donor: DataFrame, as_of, site: str = POLICY.main_site) -> DataFrame:
    day = appointment.filter(
        (F.col("scheduled_date") == F.lit(as_of)) & (ci_ai("location") == ci_ai(F.lit(site)))
    ).join(donor.select("donor_id"), "donor_id", "left_semi")
    scheduled = F.col("status").eqNullSafe(F.lit("Scheduled"))
    return day.agg(
        F.count_if(scheduled).cast("long").alias("scheduled"),
        F.count_if(~scheduled).cast("long").alias("not_scheduled"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def appointment_worklist(hospital: DataFrame, appointment: DataFrame, donor: DataFrame, as_of) -> DataFrame:
    """Scheduled appointments booked under each hospital's name, with timing tags and counts.

    The text join runs on the folded text of name and location, so it is
    an ordinary hash-partitioned equi-join.
    """
    a = appointment.filter(F.col("status") == "Scheduled")
    d = donor.select("donor_id", "first_name", "last_name", "phone", "blood_group_id")
    h = hospital.select("hospital_id", F.col("name").alias("_hname"))
    j = a.join(d, "donor_id").join(h, ci_ai(a["location"]) == ci_ai(h["_hname"]))
    counts = j.groupBy("hospital_id").agg(F.count(F.lit(1)).cast("long").alias("hospital_count"))
    timing = (
        F.when(F.col("scheduled_date") < F.lit(as_of), "overdue")
        .when(F.col("scheduled_date") == F.lit(as_of), "today")
        .otherwise("upcoming")
    )
    return j.join(counts, "hospital_id").select(
        "hospital_id", "appointment_id", "donor_id", full_name().alias("donor_name"), "phone",
        group_name("blood_group_id").alias("group_name"), "scheduled_date", "time_slot",
        timing.alias("timing"), "hospital_count",
    )


def certificate_register(
    donations: DataFrame, donor: DataFrame, as_of, prefix: str = "DON", fallback: str = "Blood Donation Centre"
) -> DataFrame:
    """Certificate data for every Collected, Tested or Approved donation."""
    d = donor.select("donor_id", "first_name", "last_name")
    j = once(
        donations.filter(F.col("status").isin("Collected", "Tested", "Approved")),
        "donation_id", "donor_id", "blood_group_id", "units_donated", "donation_date", "donated_at_location",
    ).join(d, "donor_id")
    year = F.year(F.lit(as_of)).cast("string")
    return j.select(
        "donation_id", "donor_id", full_name().alias("donor_name"),
        group_name("blood_group_id").alias("group_name"), "units_donated",
        F.date_format("donation_date", "d MMMM yyyy").alias("date_text"),
        F.when(F.col("donated_at_location").isNull() | (F.col("donated_at_location") == ""), F.lit(fallback))
        .otherwise(F.col("donated_at_location")).alias("place"),
        F.concat(F.lit(prefix), F.lit("-"), zero_pad("donation_id", 5), F.lit("-"), year).alias("certificate_no"),
    )


def same_day_collections(donations: DataFrame, donor: DataFrame) -> DataFrame:
    """Pairs of a donation and the same donor's Collected donations on its date."""
    known = once(donations, "donation_id", "donor_id", "donation_date", "status").join(
        donor.select("donor_id"), "donor_id", "left_semi"
    )
    m = known.filter(F.col("status") == "Collected").select(
        F.col("donation_id").alias("match_id"), "donor_id", "donation_date"
    )
    return known.join(m, ["donor_id", "donation_date"]).select("donation_id", "match_id", "donor_id", "donation_date")


def request_details(blood_request: DataFrame, hospital: DataFrame) -> DataFrame:
    h = hospital.select("hospital_id", F.col("name").alias("hospital_name"), F.col("email").alias("hospital_email"), "city")
    return blood_request.join(h, "hospital_id").select(
        "request_id", "hospital_id", "hospital_name", "hospital_email", "city",
        group_name("blood_group_id").alias("group_name"), "units_required", "urgency", "status",
        "request_date", "required_by_date", "purpose",
    )


def directory_listing(hospital: DataFrame, ngo: DataFrame, donor: DataFrame) -> DataFrame:
    """The form pick lists: all hospitals, verified NGOs, all donors with their flag."""
    no_flag = F.lit(None).cast("boolean").alias("is_eligible")
    h = hospital.select(F.lit("hospital").alias("kind"), F.col("hospital_id").alias("record_id"), "name", no_flag)
    n = ngo.filter(F.col("is_verified")).select(F.lit("ngo").alias("kind"), F.col("ngo_id").alias("record_id"), "name", no_flag)
    d = donor.select(F.lit("donor").alias("kind"), F.col("donor_id").alias("record_id"), full_name().alias("name"), "is_eligible")
    return h.unionByName(n).unionByName(d)


def booking_locations(hospital: DataFrame, donation_camp: DataFrame, site: str = POLICY.main_site) -> DataFrame:
    """Places a donor can book: the site, distinct hospital names, then active camps by date."""
    spark = hospital.sparkSession
    # Hospital names in folded order; an exact repeat of an earlier entry
    # (the site or an earlier name) is dropped, keeping the first occurrence.
    names = hospital.select(
        F.lit(1).alias("section"), ci_ai("name").alias("_k1"), F.col("hospital_id").alias("_k2"),
        F.lit(None).cast("date").alias("_k3"), F.col("name").alias("location"),
    )
    firsts = names.groupBy("location").agg(F.min(F.struct("_k1", "_k2")).alias("_first"))
    names = names.join(firsts, "location").filter(
        (F.col("_first._k1") == F.col("_k1")) & (F.col("_first._k2") == F.col("_k2")) & (F.col("location") != F.lit(site))
    ).drop("_first")
    camps = donation_camp.filter(F.col("status").isin("Upcoming", "Ongoing")).select(
        F.lit(2).alias("section"), F.lit(None).cast(names.schema["_k1"].dataType).alias("_k1"),
        F.col("camp_id").alias("_k2"), F.col("camp_date").alias("_k3"),
        F.concat(
            F.lit("Camp: "), F.col("name"), F.lit(" ("), F.col("location"), F.lit(") - "),
            F.date_format("camp_date", "dd/MM/yyyy"),
        ).alias("location"),
    )
    head = spark.range(1).select(
        F.lit(0).alias("section"), F.lit(None).cast(names.schema["_k1"].dataType).alias("_k1"),
        F.lit(0).cast("long").alias("_k2"), F.lit(None).cast("date").alias("_k3"), F.lit(site).alias("location"),
    )
    allrows = head.unionByName(names).unionByName(camps)
    ranked = global_position(allrows, [F.col("section"), F.col("_k1"), F.col("_k3"), F.col("_k2")])
    return ranked.select(F.col("position").cast("long").alias("position"), "location")


def notification_outbox(blood_request: DataFrame, hospital: DataFrame) -> DataFrame:
    """One notification per created, approved or rejected request whose hospital has an e-mail."""
    h = hospital.filter(~is_blank("email")).select("hospital_id", F.col("email").alias("recipient"))
    j = blood_request.join(h, "hospital_id")
    s = F.col("status")
    events = F.array(
        F.lit("Created"),
        F.when(s.isin("Approved", "Fulfilled"), F.lit("Approved")),
        F.when(s == "Rejected", F.lit("Rejected")),
    )
    e = j.select("*", F.explode(F.filter(events, lambda x: x.isNotNull())).alias("action"))
    created = F.col("action") == "Created"
    return e.select(
        "request_id", "action", "recipient", group_name("blood_group_id").alias("group_name"), "units_required",
        F.when(created, F.col("urgency")).alias("urgency"), F.when(created, F.col("purpose")).alias("purpose"),
    )


def _first_entity(table: DataFrame, key: str) -> DataFrame:
    """Per user_id, the entity row with the lowest id (a partial min aggregate)."""
    return table.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(key).alias(key))


def account_visible_records(
    user_account, hospital, donor, ngo, blood_request, invoice, appointment, donations, donation_camp
) -> DataFrame:
    """Per Hospital, Donor and NGO account, the records its row scoping lets it see."""
    accounts = user_account.select("user_id", "role")
    hosp = accounts.filter(F.col("role") == "Hospital").join(_first_entity(hospital, "hospital_id"), "user_id")
    don = accounts.filter(F.col("role") == "Donor").join(_first_entity(donor, "donor_id"), "user_id")
    ng = accounts.filter(F.col("role") == "NGO").join(_first_entity(ngo, "ngo_id"), "user_id")

    def rows(owner: DataFrame, facts: DataFrame, on: str, kind: str, rid: str) -> DataFrame:
        return owner.join(facts.select(on, rid), on).select(
            "user_id", F.lit(kind).alias("record_type"), F.col(rid).alias("record_id")
        )

    names = hospital.select("hospital_id", F.col("name").alias("_hname"))
    hosp_named = hosp.join(names, "hospital_id")
    appts_by_name = hosp_named.join(
        appointment.select("appointment_id", "location"), ci_ai(F.col("_hname")) == ci_ai(F.col("location"))
    ).select("user_id", F.lit("appointment").alias("record_type"), F.col("appointment_id").alias("record_id"))
    parts = [
        rows(hosp, blood_request, "hospital_id", "request", "request_id"),
        rows(hosp, invoice, "hospital_id", "invoice", "invoice_id"),
        appts_by_name,
        rows(don, donations, "donor_id", "donation", "donation_id"),
        rows(don, appointment, "donor_id", "appointment", "appointment_id"),
        rows(ng, donation_camp, "ngo_id", "camp", "camp_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def lookup_accounts(user_account: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve a table of keys (column ``lookup_key``) to accounts by username or e-mail.

    Two equi-joins on folded keys (one per column) replace an OR join;
    a key matching both columns of one account reports 'username'.
    """
    k = keys.select("lookup_key").filter(F.col("lookup_key").isNotNull()).distinct()
    u = user_account.select("user_id", "username", "email")
    by_user = k.join(u, ci_ai(k["lookup_key"]) == ci_ai(u["username"])).select(
        "lookup_key", "user_id", F.lit("username").alias("matched_on")
    )
    by_mail = k.join(u, ci_ai(k["lookup_key"]) == ci_ai(u["email"])).select(
        "lookup_key", "user_id", F.lit("email").alias("matched_on")
    )
    both = by_user.unionByName(by_mail).groupBy("lookup_key", "user_id").agg(
        F.bool_or(F.col("matched_on") == "username").alias("_by_user"))
    return both.select("lookup_key", "user_id",
                       F.when(F.col("_by_user"), "username").otherwise("email").alias("matched_on"))


def donor_eligibility(donor: DataFrame, as_of, cooldown_days: int = POLICY.cooldown_days) -> DataFrame:
    """Eligibility, days since last donation, cooldown countdown and age per donor."""
    since = F.datediff(F.lit(as_of), F.col("last_donation_date"))
    eligible = (F.col("last_donation_date").isNull() | (since > cooldown_days)) & F.coalesce(
        F.col("is_eligible"), F.lit(False)
    )
    countdown = F.when(since.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), F.lit(cooldown_days) - since))
    return donor.select(
        "donor_id",
        eligible.alias("eligible"),
        since.cast("int").alias("days_since"),
        countdown.cast("int").alias("countdown"),
        F.floor(F.datediff(F.lit(as_of), F.col("date_of_birth")) / F.lit(365.25)).cast("int").alias("age"),
    )


def search_donors(donor: DataFrame, term: str | None = None, group_id: int | None = None, eligible: bool | None = None) -> DataFrame:
    """Donors matching every given filter; the term is a substring pattern ignoring case and accents."""
    cond = F.lit(True)
    if term is not None:
        pattern = F.concat(F.lit("%"), fold(F.lit(term)), F.lit("%"))
        cond = cond & (
            F.like(fold(F.col("first_name")), pattern)
            | F.like(fold(F.col("last_name")), pattern)
            | F.like(fold(F.col("phone")), pattern)
            | F.coalesce(F.like(fold(F.col("email")), pattern), F.lit(False))
        )
    if group_id is not None:
        cond = cond & (F.col("blood_group_id") == F.lit(group_id))
    if eligible is not None:
        cond = cond & F.col("is_eligible").eqNullSafe(F.lit(eligible)) & F.col("is_eligible").isNotNull()
    return donor.filter(cond).select(
        "donor_id", "first_name", "last_name", "phone", "email", "blood_group_id", "is_eligible"
    )


def lookup(table: DataFrame, keys: DataFrame, on: str, ignore_case_and_accents: bool = False) -> DataFrame:
    """Rows of ``table`` whose ``on`` column matches any value in ``keys`` (column ``on``).

    A semi-join against the distinct keys: the whole key table is resolved
    in one shuffle (or a broadcast when adaptive execution finds it small).
    """
    k = keys.select(F.col(on).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    if ignore_case_and_accents:
        return table.join(k, ci_ai(F.col(on)) == ci_ai(F.col("_key")), "left_semi")
    return table.join(k, F.col(on) == F.col("_key"), "left_semi")
