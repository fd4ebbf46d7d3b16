"""Data-quality jobs: rule-based validation with quarantine, schema
constraint checks, duplicate keys, orphan references, text cleaning and
normalisation.

Validation evaluates every rule as a Column in one projection and keeps
the first failing rule's code (``coalesce`` of ``when``), so one pass over
the table splits it into valid rows and a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.columns import WS_CLASS, age_years, blank_to_null, ci_ai, is_blank, trim_ws
from haemoflow.policy import (
    APPOINTMENT_STATUSES,
    CAMP_STATUSES,
    DONATION_STATUSES,
    DONATION_TYPES,
    COMPONENTS,
    GENDERS,
    HOSPITAL_TYPES,
    INVOICE_STATUSES,
    ORGANIZER_TYPES,
    REQUEST_STATUSES,
    ROLES,
    TIME_SLOTS,
    URGENCIES,
)
from haemoflow.sources.schemas import KEYS
from haemoflow.sources.tables import once

_WS_CHARS = WS_CLASS[1:-1]
# Characters allowed in a person's name: ASCII letters, white space, '.', '-' and apostrophe.
NAME_BAD_CHAR = rf"[^A-Za-z{_WS_CHARS}.'\-]"
USERNAME_BAD_CHAR = r"[^A-Za-z0-9._]"
EMAIL_PATTERN = rf"^[^@{_WS_CHARS}]+@([A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}\z"
MOBILE_PATTERN = r"^[6-9][0-9]{9}\z"


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Code of the first rule whose failure condition holds (NULL when none).

    A rule whose condition evaluates to NULL does not fail.
    """
    return F.coalesce(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(code)) for code, bad in rules])


def rule_results(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per input row: key, valid, reason."""
    reason = first_failure(rules)
    return df.select(F.col(key), reason.isNull().alias("valid"), reason.alias("reason"))


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) in one rule evaluation per row."""
    tagged = df.withColumn("reason", first_failure(rules))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def _length_outside(c: Column, lo: int, hi: int) -> Column:
    n = F.length(c)
    return c.isNull() | (n < lo) | (n > hi)


def _mobile_bad(c: str) -> Column:
    return F.col(c).isNotNull() & ~trim_ws(c).rlike(MOBILE_PATTERN)


def account_rules() -> list[tuple[str, Column]]:
    name, user = trim_ws("full_name"), trim_ws("username")
    return [
        ("name_length", _length_outside(name, 2, 100)),
        ("name_chars", name.rlike(NAME_BAD_CHAR)),
        ("username_length", _length_outside(user, 3, 50)),
        ("username_chars", user.rlike(USERNAME_BAD_CHAR)),
        ("email", F.col("email").isNotNull() & ~trim_ws("email").rlike(EMAIL_PATTERN)),
        ("role", F.col("role").isNull() | ~F.col("role").isin(*ROLES)),
        ("phone", _mobile_bad("phone")),
    ]


def donor_rules(as_of) -> list[tuple[str, Column]]:
    age = age_years("date_of_birth", as_of)
    return [
        ("first_name_missing", is_blank("first_name")),
        ("last_name_missing", is_blank("last_name")),
        ("birth_date_missing", F.col("date_of_birth").isNull()),
        ("gender", F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS)),
        ("phone", F.col("phone").isNull() | ~trim_ws("phone").rlike(MOBILE_PATTERN)),
        ("blood_group", F.col("blood_group_id").isNull() | ~F.col("blood_group_id").between(1, 8)),
        ("age", (age < 18) | (age > 65)),
    ]


def hospital_rules() -> list[tuple[str, Column]]:
    return [("name_missing", is_blank("name")), ("phone_missing", is_blank("phone"))]


def donation_rules() -> list[tuple[str, Column]]:
    u = F.col("units_donated")
    return [
        ("donor_id", F.col("donor_id").isNull() | (F.col("donor_id") < 1)),
        ("units", u.isNull() | (u < F.lit(0.1).cast("decimal(4,2)")) | (u > F.lit(2).cast("decimal(4,2)"))),
    ]


def request_rules() -> list[tuple[str, Column]]:
    return [
        ("hospital_id", F.col("hospital_id").isNull() | (F.col("hospital_id") < 1)),
        ("blood_group", F.col("blood_group_id").isNull() | ~F.col("blood_group_id").between(1, 8)),
        ("units", F.col("units_required").isNull() | (F.col("units_required") < F.lit(0.5).cast("decimal(6,2)"))),
        ("urgency", F.col("urgency").isNull() | ~F.col("urgency").isin(*URGENCIES)),
        ("due_date", F.col("required_by_date").isNotNull() & (F.col("required_by_date") <= F.col("request_date"))),
    ]


def appointment_rules() -> list[tuple[str, Column]]:
    slot = F.col("time_slot")
    return [
        ("date_not_future", F.col("created_at").isNotNull() & (F.col("scheduled_date") <= F.to_date("created_at"))),
        ("time_slot", slot.isNotNull() & (slot != "") & ~slot.isin(*TIME_SLOTS)),
        ("location_length", F.char_length("location") > 200),
        ("notes_length", F.char_length("notes") > 500),
    ]


def camp_rules() -> list[tuple[str, Column]]:
    return [
        ("name_missing", is_blank("name")),
        ("organizer_type", F.col("organizer_type").isNull() | ~F.col("organizer_type").isin(*ORGANIZER_TYPES)),
        ("location_missing", is_blank("location")),
        ("camp_date_missing", F.col("camp_date").isNull()),
        ("status", F.col("status").isNull() | ~F.col("status").isin(*CAMP_STATUSES)),
        ("negative_result", (F.col("actual_donors") < 0) | (F.col("units_collected") < 0)),
    ]


# ---------------------------------------------------------------- constraints

# Source-schema constraints: maximum text lengths, enum domains, not-null
# columns, unique columns and foreign keys (child column -> parent table).
MAX_LENGTH = {
    "user_account": {"username": 50, "full_name": 100, "email": 100, "phone": 15},
    "donor": {"first_name": 50, "last_name": 50, "phone": 15, "email": 100},
    "hospital": {"name": 150, "license_number": 50, "city": 80, "contact_person": 100, "phone": 15, "email": 100},
    "ngo": {"name": 150, "registration_number": 50, "focus_area": 100, "city": 80, "contact_person": 100,
            "phone": 15, "email": 100, "website": 255},
    "donation": {"bag_serial_number": 50, "blood_pressure": 20, "donated_at_location": 150},
    "blood_request": {"patient_name": 100, "patient_diagnosis": 255, "purpose": 255},
    "request_fulfillment": {"transport_mode": 100},
    "invoice": {"payment_reference": 255},
    "appointment": {"time_slot": 30, "location": 150},
    "donation_camp": {"name": 150, "city": 80, "contact_person": 100, "contact_phone": 15},
}
ENUMS = {
    "user_account": {"role": ROLES},
    "donor": {"gender": GENDERS},
    "hospital": {"hospital_type": HOSPITAL_TYPES},
    "donation": {"donation_type": DONATION_TYPES, "status": DONATION_STATUSES},
    "blood_request": {"component_required": COMPONENTS, "urgency": URGENCIES, "status": REQUEST_STATUSES},
    "invoice": {"status": INVOICE_STATUSES},
    "appointment": {"status": APPOINTMENT_STATUSES},
    "donation_camp": {"organizer_type": ORGANIZER_TYPES, "status": CAMP_STATUSES},
}
NOT_NULL = {
    "user_account": ["username", "full_name", "role"],
    "donor": ["first_name", "last_name", "date_of_birth", "gender", "phone", "blood_group_id"],
    "hospital": ["name", "phone"],
    "ngo": ["name", "phone"],
    "blood_inventory": ["blood_group_id", "units_available", "expiry_date"],
    "donation": ["donor_id", "blood_group_id", "donation_date", "units_donated"],
    "blood_request": ["hospital_id", "blood_group_id", "units_required", "request_date"],
    "request_fulfillment": ["request_id", "inventory_id", "units_provided", "fulfilled_by"],
    "invoice": ["hospital_id", "fulfillment_id", "amount"],
    "appointment": ["donor_id", "scheduled_date"],
    "donation_camp": ["organizer_type", "name", "location", "camp_date"],
    "audit_log": ["action", "created_at"],
}
UNIQUE = {
    "user_account": [["username"], ["email"]],
    "donor": [["phone"], ["email"]],
    "hospital": [["license_number"], ["phone"], ["email"]],
    "ngo": [["registration_number"], ["phone"], ["email"]],
    "donation": [["bag_serial_number"]],
    "request_fulfillment": [["request_id"]],
    "appointment": [["donor_id", "scheduled_date", "status"]],
}
FOREIGN_KEYS = [
    ("donor", "user_id", "user_account"),
    ("hospital", "user_id", "user_account"),
    ("ngo", "user_id", "user_account"),
    ("donation", "phlebotomist_id", "user_account"),
    ("request_fulfillment", "fulfilled_by", "user_account"),
    ("donation_camp", "created_by", "user_account"),
    ("audit_log", "user_id", "user_account"),
    ("donation", "donor_id", "donor"),
    ("appointment", "donor_id", "donor"),
    ("blood_request", "hospital_id", "hospital"),
    ("invoice", "hospital_id", "hospital"),
    ("donation_camp", "hospital_id", "hospital"),
    ("donation_camp", "ngo_id", "ngo"),
    ("request_fulfillment", "request_id", "blood_request"),
    ("request_fulfillment", "inventory_id", "blood_inventory"),
    ("invoice", "fulfillment_id", "request_fulfillment"),
]
# Row checks of the source schema (beyond enums, lengths and not-null).
def row_checks() -> dict[str, list[tuple[str, Column]]]:
    return {
    "donor": [("blood_group_range", ~F.col("blood_group_id").between(1, 8))],
    "blood_inventory": [("blood_group_range", ~F.col("blood_group_id").between(1, 8))],
    "donation": [
        ("units_range", (F.col("units_donated") <= 0) | (F.col("units_donated") > 2)),
        ("blood_group_range", ~F.col("blood_group_id").between(1, 8)),
    ],
    "blood_request": [("blood_group_range", ~F.col("blood_group_id").between(1, 8))],
    }


# Unique codes without accents compare in lower case; names, e-mails and usernames by folded text.
CODE_COLUMNS = {"phone", "license_number", "registration_number", "bag_serial_number"}


def match_key(c: str) -> Column:
    """The form in which values of a unique text column are compared."""
    return F.lower(F.col(c)) if c in CODE_COLUMNS else ci_ai(c)


def row_rules(name: str) -> list[tuple[str, str, Column]]:
    """The rules that a row of a table keeps or breaks on its own: kind, column or rule name, and whether it is broken."""
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(name, [])]
    rules += [("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*values)) for c, values in ENUMS.get(name, {}).items()]
    rules += [("length", c, F.char_length(c) > n) for c, n in MAX_LENGTH.get(name, {}).items()]
    return rules + [("check", code, bad) for code, bad in row_checks().get(name, [])]


REFUSALS = {"not_null": "missing_", "enum": "unknown_", "length": "too_long_", "check": ""}


def first_broken_rule(name: str, columns: list[str] | None = None) -> Column:
    """Why a row may not enter a table, or NULL; with ``columns``, by the rules on those columns alone."""
    rules = [r for r in row_rules(name) if columns is None or r[1] in columns]
    return F.coalesce(F.lit(None).cast("string"), *[F.when(bad, F.lit(REFUSALS[kind] + c)) for kind, c, bad in rules])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference matches no parent key, for every foreign key.

    Each check is a ``left_anti`` join of the child's (key, reference)
    pairs -- repeated rows collapsed first -- against the parent's keys.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        ck = KEYS[child]
        refs = tables[child].select(F.col(ck).alias("child_key"), F.col(column).alias("ref_value")).filter(
            F.col("ref_value").isNotNull()
        ).distinct()
        keys = tables[parent].select(F.col(KEYS[parent]).alias("ref_value"))
        parts.append(
            refs.join(keys, "ref_value", "left_anti").select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "child_key", "ref_value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row: key, copies, versions.

    Counting per key first shuffles only (key, count) partials; whole rows
    are compared only for the few keys held more than once, so long text
    columns of a large table never cross a shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    held = df.join(counts.select(key), df[key].eqNullSafe(counts[key]), "left_semi")
    versions = held.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return counts.join(versions, counts[key].eqNullSafe(versions[key])).select(
        counts[key].alias(key), F.col("copies").cast("long"), F.col("versions").cast("long")
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row in any table, with copies and distinct versions."""
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        parts.append(repeated_keys(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "copies", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Every break of a primary key, unique, not-null, enum, length, check or foreign-key constraint.

    Row-level rules (not-null, enum, length, checks) run in one pass per
    table through ``explode`` of the failed rule names; key rules are
    aggregates and anti-joins.  Unique text is compared ignoring case.  Columns: table_name, constraint_type,
    constraint_name, record_key, detail.
    """
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        rules = row_rules(name)
        if rules:
            failed = F.filter(
                F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")))
                          for t, c, bad in rules]),
                lambda x: x.isNotNull(),
            )
            row_breaks = df.select(F.col(key).alias("record_key"), F.explode(failed).alias("f")).distinct()
            parts.append(row_breaks.select(
                F.lit(name).alias("table_name"), F.col("f.t").alias("constraint_type"), F.col("f.c").alias("constraint_name"),
                "record_key", F.lit(None).cast("string").alias("detail"),
            ))
        # primary key: a key held by different rows (exact repeats are one row), or a NULL key
        pk = repeated_keys(df, key).filter(F.col("versions") > 1).select(key, "versions").unionByName(
            df.filter(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 0)
            .select(F.lit(None).cast("long").alias(key), F.col("versions").cast("long"))
        )
        parts.append(pk.select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint_type"), F.lit(key).alias("constraint_name"),
            F.col(key).alias("record_key"), F.concat(F.col("versions").cast("string"), F.lit(" versions")).alias("detail"),
        ))
        for cols in UNIQUE.get(name, []):
            present = df.select(key, *cols).distinct()
            for c in cols:
                present = present.filter(F.col(c).isNotNull())
            compared = [f"_as_{c}" for c in cols]
            text = {f.name for f in df.schema if f.dataType.simpleString() == "string"}
            present = present.select("*", *[(match_key(c) if c in text else F.col(c)).alias(k) for c, k in zip(cols, compared)])
            clash = present.groupBy(*compared).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            parts.append(present.join(clash.select(*compared), compared, "left_semi").select(
                F.lit(name).alias("table_name"), F.lit("unique").alias("constraint_type"),
                F.lit(",".join(cols)).alias("constraint_name"), F.col(key).alias("record_key"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("detail"),
            ))
    fk = orphan_references(tables).select(
        "child_table", F.lit("foreign_key").alias("constraint_type"), "child_column", "child_key",
        F.col("ref_value").cast("string"),
    ).toDF("table_name", "constraint_type", "constraint_name", "record_key", "detail")
    out = fk
    for p in parts:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cleaning

_SCRIPT_STYLE = r"(?is)<(script|style)(?=[\s/>])[^>]*>.*?</\1(?=[\s/>])[^>]*>"
_TAG = r"<[A-Za-z/!][^>]*>"


def strip_markup(c: Column) -> Column:
    """Drop script and style elements with their content, then every other tag
    (keeping inner text); escape remaining ``&``, ``<`` and ``>``; trim."""
    no_blocks = F.regexp_replace(c, _SCRIPT_STYLE, "")
    no_tags = F.regexp_replace(no_blocks, _TAG, "")
    escaped = F.replace(F.replace(F.replace(no_tags, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    return trim_ws(escaped)


def clean_text(df: DataFrame, skip: Sequence[str] = ("start_time", "end_time")) -> DataFrame:
    """Strip markup from every string column not in ``skip``; other columns pass unchanged."""
    out = []
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string" and field.name not in skip:
            out.append(strip_markup(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def normalize_email(c: Column) -> Column:
    """Lower-case an address; Gmail addresses also lose dots and ``+tags`` in the local part."""
    e = F.lower(c)
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    gmail = e.contains("@") & domain.isin("gmail.com", "googlemail.com")
    g_local = F.replace(F.substring_index(local, "+", 1), F.lit("."), F.lit(""))
    return F.when(gmail, F.concat(g_local, F.lit("@gmail.com"))).otherwise(e)


def normalized_rows(donor: DataFrame) -> DataFrame:
    """All donor rows and columns, with texts trimmed, defaults filled in and e-mail addresses in their normal form."""
    return donor.withColumns({
        "first_name": trim_ws("first_name"),
        "last_name": trim_ws("last_name"),
        "phone": trim_ws("phone"),
        "email": normalize_email(blank_to_null("email")),
        "address": blank_to_null("address"),
        "is_eligible": F.coalesce("is_eligible", F.lit(True)),
    })


def normalize_donors(donor: DataFrame) -> DataFrame:
    """The normalised columns of every donor."""
    return normalized_rows(donor).select("donor_id", "first_name", "last_name", "phone", "email", "address", "is_eligible")


def donor_state_drift(donor: DataFrame, donations: DataFrame) -> DataFrame:
    """Donors whose stored last date or flag disagrees with their recorded donations."""
    derived = once(donations, "donation_id", "donor_id", "donation_date").groupBy("donor_id").agg(
        F.max("donation_date").alias("derived_last_date"), F.count(F.lit(1)).alias("donations")
    )
    j = donor.select("donor_id", "last_donation_date", "is_eligible").join(derived, "donor_id", "left")
    n = F.coalesce("donations", F.lit(0)).cast("long")
    flag = F.coalesce(F.col("is_eligible"), F.lit(False)) & (n > 0)
    return j.filter(~F.col("last_donation_date").eqNullSafe(F.col("derived_last_date")) | flag).select(
        "donor_id", F.col("last_donation_date").alias("stored_last_date"), "derived_last_date",
        n.alias("donations"), flag.alias("flag_still_set"),
    )


def deletable_records(donor, donations, appointment, hospital, blood_request, invoice) -> DataFrame:
    """Whether each donor and hospital could be deleted, with the first refusal reason."""
    used = donations.select("donor_id").unionByName(appointment.select("donor_id")).distinct()
    d = donor.select("donor_id").join(used.withColumn("_used", F.lit(True)), "donor_id", "left").select(
        F.lit("donor").alias("record_type"), F.col("donor_id").alias("record_id"),
        F.when(F.col("_used"), "has_donations_or_appointments").alias("reason"),
    )
    req = blood_request.groupBy("hospital_id").agg(
        F.max((F.col("status") == "Pending").cast("int")).alias("_pending"), F.count(F.lit(1)).alias("_reqs")
    )
    inv = invoice.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("_invs"))
    h = hospital.select("hospital_id").join(req, "hospital_id", "left").join(inv, "hospital_id", "left").select(
        F.lit("hospital").alias("record_type"), F.col("hospital_id").alias("record_id"),
        F.when(F.col("_pending") == 1, "has_pending_requests")
        .when(F.col("_reqs") > 0, "has_requests")
        .when(F.col("_invs") > 0, "has_invoices").alias("reason"),
    )
    return d.unionByName(h).select("record_type", "record_id", F.col("reason").isNull().alias("deletable"), "reason")
