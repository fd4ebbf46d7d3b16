"""Table maintenance as set operations: appends with new ids, keyed
updates, signups and guarded deletes.

Each takes a table of changes (with a ``seq`` column giving command order)
and returns the new rows or table together with the refused changes and
their reasons, so accepted plus refused always equals the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.functions.columns import is_blank
from haemoflow.functions.ordering import global_position
from haemoflow.operators.quality import FOREIGN_KEYS, UNIQUE, deletable_records, first_broken_rule, match_key
from haemoflow.session import ensure_checkpoint_dir
from haemoflow.sources.schemas import KEYS, schema


# ------------------------------------------------------------------ appends

# Values that a new row gets where it has none.
DEFAULTS = {
    "donor": {"is_eligible": True},
    "hospital": {"hospital_type": "Private"},
    "ngo": {"is_verified": False},
    "blood_request": {"component_required": "Whole Blood", "urgency": "Normal", "status": "Pending", "crossmatch_required": True},
    "donation_camp": {"expected_donors": 0, "actual_donors": 0, "units_collected": 0, "status": "Upcoming"},
    "user_account": {"is_active": True, "failed_login_count": 0},
}
TIMESTAMP_DEFAULT = {"donor": "created_at", "hospital": "registered_at", "ngo": "registered_at", "donation_camp": "created_at",
                     "user_account": "created_at"}
DATE_DEFAULT = {"blood_request": "request_date"}


def _conform(rows: DataFrame, name: str, as_of) -> DataFrame:
    """Rows in the table's column layout (key still NULL), defaults filled in."""
    defaults = DEFAULTS[name]
    out = []
    for f in schema(name).fields:
        c = F.col(f.name) if f.name in rows.columns else F.lit(None)
        if f.name in defaults:
            c = F.coalesce(c.cast(f.dataType), F.lit(defaults[f.name]).cast(f.dataType))
        if TIMESTAMP_DEFAULT.get(name) == f.name:
            c = F.coalesce(c, F.lit(as_of).cast("timestamp"))
        if DATE_DEFAULT.get(name) == f.name:
            c = F.coalesce(c, F.lit(as_of).cast("date"))
        out.append(c.cast(f.dataType).alias(f.name))
    return rows.select("seq", *out)


def _refusal(df: DataFrame, reason) -> DataFrame:
    return df.select("seq", reason.alias("reason"))


def first_on_every_key(cands: DataFrame, keys: list[str], spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Resolve clashes inside one batch: the earlier of two clashing rows wins.

    Rounds: rows that come first (lowest seq) on every non-NULL key are
    accepted; rows clashing with an accepted row on some key are refused;
    the rest wait for the next round.  A row refused on one key therefore
    never blocks a later row on another key.
    """
    accepted_parts, refused_parts = [], []
    ensure_checkpoint_dir(spark)
    remaining = cands
    while True:
        flags = []
        r = remaining
        for k in keys:
            first = r.filter(F.col(k).isNotNull()).groupBy(match_key(k).alias(f"_k_{k}")).agg(F.min("seq").alias(f"_m_{k}"))
            r = r.join(first, match_key(k) == F.col(f"_k_{k}"), "left")
            flags.append(F.col(f"_m_{k}").isNull() | (F.col(f"_m_{k}") == F.col("seq")))
        winners_mask = reduce(lambda a, b: a & b, flags, F.lit(True))
        # One materialisation per round; later reads of this round are cheap scans.
        tagged = r.select(*cands.columns, winners_mask.alias("_win")).checkpoint(eager=True)
        winners = tagged.filter("_win").drop("_win")
        rest = tagged.filter(~F.col("_win")).drop("_win")
        if winners.isEmpty():
            break
        accepted_parts.append(winners)
        if rest.isEmpty():
            break
        clash = None
        for k in keys:
            hit = rest.join(winners.select(match_key(k).alias("_w")).filter(F.col("_w").isNotNull()),
                            match_key(k) == F.col("_w"), "left_semi")
            part = _refusal(hit, F.lit(f"duplicate_{k}"))
            clash = part if clash is None else clash.unionByName(part)
        clash = clash.groupBy("seq").agg(F.min("reason").alias("reason"))
        refused_parts.append(clash)
        remaining = rest.join(clash.select("seq"), "seq", "left_anti")
    empty_acc = cands.limit(0)
    empty_ref = cands.select("seq", F.lit(None).cast("string").alias("reason")).limit(0)
    return (reduce(DataFrame.unionByName, accepted_parts, empty_acc),
            reduce(DataFrame.unionByName, refused_parts, empty_ref))


def _taken(cands: DataFrame, table: DataFrame, columns: list[str]) -> tuple[DataFrame, list]:
    """Look up each unique column in ``table``: the candidates with the matches, and a reason for each column."""
    reasons = []
    for c in columns:
        held = table.select(match_key(c).alias(f"_t_{c}")).filter(F.col(f"_t_{c}").isNotNull()).distinct()
        cands = cands.join(held, match_key(c) == F.col(f"_t_{c}"), "left")
        reasons.append(F.when(F.col(f"_t_{c}").isNotNull(), F.lit(f"duplicate_{c}")))
    return cands, reasons


def append_records(tables: dict[str, DataFrame], name: str, rows: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` (with ``seq``) into table ``name``: (accepted rows with new ids, refused).

    A row is refused if it lacks a required value, holds an unknown or overlong
    one, refers to a row that doesn't exist, or repeats a unique value of the
    table or of an earlier accepted row.
    """
    spark = rows.sparkSession
    key = KEYS[name]
    current = tables[name]
    unique = [c for (c,) in UNIQUE.get(name, [])]
    cands = _conform(rows, name, as_of)
    reasons = [first_broken_rule(name)]
    # One left join per check against a distinct key set keeps the plan linear.
    for c, parent in [(c, parent) for child, c, parent in FOREIGN_KEYS if child == name and c in rows.columns]:
        pk = tables[parent].select(F.col(KEYS[parent]).alias(f"_pk_{c}")).distinct()
        cands = cands.join(pk, F.col(c) == F.col(f"_pk_{c}"), "left")
        reasons.append(F.when(F.col(c).isNotNull() & F.col(f"_pk_{c}").isNull(), F.lit(f"unknown_{c}")))
    cands, repeats = _taken(cands, current, unique)
    reasons += repeats
    checked = cands.withColumn("_why", F.coalesce(*reasons))
    refused = [checked.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))]
    cands = checked.filter(F.col("_why").isNull()).select("seq", *schema(name).fieldNames())
    accepted, clashes = first_on_every_key(cands, unique, spark) if unique else (cands, None)
    if clashes is not None:
        refused.append(clashes)
    top = current.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = global_position(accepted, [F.col("seq").asc()], "_pos").crossJoin(top)
    out = numbered.withColumn(key, (F.col("_top") + F.col("_pos")).cast("long")).select("seq", *schema(name).fieldNames())
    return out, reduce(DataFrame.unionByName, refused)


# ------------------------------------------------------------------ updates

def apply_updates(table: DataFrame, changes: DataFrame, key: str, columns: list[str],
                  owner: tuple[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``columns`` by key from ``changes`` (with ``seq``); the last change wins and NULL overwrites.

    ``owner=(change_col, table_col)`` restricts a change to rows whose
    ``table_col`` equals the change's ``change_col`` (an NGO editing only its
    own camps).  A change is refused if a new value is missing though required,
    unknown or too long.  Returns (new table, refused changes).
    """
    name = next(n for n, k in KEYS.items() if k == key)
    checked = changes.withColumn("_why", first_broken_rule(name, columns))
    broken = checked.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    changes = checked.filter(F.col("_why").isNull()).drop("_why")
    known = changes.join(table.select(key), key, "left_semi")
    refused = [_refusal(changes.join(table.select(key), key, "left_anti"), F.lit("unknown_key")), broken]
    if owner is not None:
        oc, tc = owner
        own = table.select(key, F.col(tc).alias("_own"))
        j = known.join(own, key)
        refused.append(_refusal(j.filter(~F.col(oc).eqNullSafe(F.col("_own"))), F.lit("not_owner")))
        known = j.filter(F.col(oc).eqNullSafe(F.col("_own"))).drop("_own")
    last = known.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("seq")).alias("_new"))
    j = table.join(last, key, "left")
    matched = F.col("_new").isNotNull()
    out = j.select(*[F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                     if c in columns else F.col(c) for c in table.columns])
    return out, reduce(DataFrame.unionByName, refused)


def apply_profile_updates(user_account: DataFrame, entity: DataFrame, entity_key: str, changes: DataFrame,
                          account_columns: list[str], entity_columns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Update an account and its linked entity together, or neither.

    ``changes`` holds user_id, seq and the new values.  A change is refused
    whole if its account doesn't exist or has no linked entity row, or if a new
    value of either is missing though required, unknown or too long.
    """
    name = next(n for n, k in KEYS.items() if k == entity_key)
    linked = entity.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(entity_key).alias(entity_key))
    accounts = user_account.select("user_id", F.lit(True).alias("_known")).distinct()
    why = F.coalesce(F.when(F.col("_known").isNull(), F.lit("unknown_account")), F.when(F.col(entity_key).isNull(), F.lit("no_linked_entity")),
                     first_broken_rule("user_account", account_columns), first_broken_rule(name, entity_columns))
    checked = changes.join(accounts, "user_id", "left").join(linked, "user_id", "left").withColumn("_why", why)
    ok = checked.filter(F.col("_why").isNull())
    acc, _ = apply_updates(user_account, ok.select("user_id", "seq", *account_columns), "user_id", account_columns)
    ent, _ = apply_updates(entity, ok.select(entity_key, "seq", *entity_columns), entity_key, entity_columns)
    return acc, ent, checked.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))


# ------------------------------------------------------------------ signups

SIGNUP_ENTITY = {"Donor": "donor", "Hospital": "hospital", "NGO": "ngo"}
# Where a signup's unique values are held while signups are compared, in the order of the table's unique columns.
ENTITY_KEYS = {"donor": ["_phone", "_email"], "hospital": ["_code", "_phone", "_email"], "ngo": ["_code", "_phone", "_email"]}


def _entity_rows(signups: DataFrame, table: str) -> DataFrame:
    """Signups in the columns of their entity's table; an organisation without a name takes the account holder's."""
    if "name" in schema(table).fieldNames():
        named = F.col("entity_name") if "entity_name" in signups.columns else F.lit(None)
        return signups.withColumn("name", F.coalesce(named, F.col("full_name")))
    return signups


def onboard_accounts(tables: dict[str, DataFrame], signups: DataFrame, as_of) -> dict[str, DataFrame]:
    """Create accounts from signups and the donor, hospital or NGO row of each, both or neither.

    Refuses a role other than Donor, Hospital or NGO; an account or entity row
    that lacks a required value or holds an unknown or overlong one; and a
    username, e-mail, phone, licence or registration number already taken
    (ignoring case and accents) in its table or by an earlier accepted signup.
    Returns the new accounts, the new entity rows per table and the refusals.
    """
    spark = signups.sparkSession
    optional = [c for c in ("username", "full_name", "email", "phone") if c not in signups.columns]
    signups = signups.select("*", *[F.lit(None).cast("string").alias(c) for c in optional])
    users = tables["user_account"]
    known = F.coalesce(F.col("role").isin(*SIGNUP_ENTITY), F.lit(False))
    refused = [_refusal(signups.filter(~known), F.lit("role"))]
    cands, repeats = _taken(signups.filter(known), users, ["username", "email"])
    cands = cands.withColumn("_why", F.coalesce(first_broken_rule("user_account"), *repeats))
    refused.append(_refusal(cands.filter(F.col("_why").isNotNull()), F.col("_why")))
    cands = cands.filter(F.col("_why").isNull()).select(*signups.columns)

    # Would the entity's own table take the row?
    fit = []
    for role, table in SIGNUP_ENTITY.items():
        rows = _conform(_entity_rows(cands.filter(F.col("role") == role), table), table, as_of)
        unique = [c for (c,) in UNIQUE[table]]
        rows, repeats = _taken(rows, tables[table], unique)
        # Unique within the table of each role, so the role is part of the value.
        values = [F.concat(F.lit(f"{role} "), match_key(c)).alias(k) for c, k in zip(unique, ENTITY_KEYS[table])]
        values += [F.lit(None).cast("string").alias(k) for k in ("_phone", "_email", "_code") if k not in ENTITY_KEYS[table]]
        fit.append(rows.select("seq", F.coalesce(first_broken_rule(table), *repeats).alias("_why"), *values))
    judged = reduce(DataFrame.unionByName, fit)
    refused.append(_refusal(judged.filter(F.col("_why").isNotNull()), F.col("_why")))
    cands = cands.join(judged.filter(F.col("_why").isNull()).drop("_why"), "seq")
    accepted, clashes = first_on_every_key(cands, ["username", "email", "_phone", "_email", "_code"], spark)
    refused.append(clashes.select("seq", F.regexp_replace("reason", "__", "_").alias("reason")))

    def numbered(rows: DataFrame, table: str) -> DataFrame:
        """New rows of a table with the keys after its last one, in order of arrival."""
        key = KEYS[table]
        top = tables[table].agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
        placed = global_position(rows, [F.col("seq").asc()], "_pos").crossJoin(top)
        return placed.withColumn(key, (F.col("_top") + F.col("_pos")).cast("long")).drop("_top", "_pos")

    accounts = numbered(accepted, "user_account")
    out = {"user_account": _conform(accounts, "user_account", as_of).drop("seq"), "refused": reduce(DataFrame.unionByName, refused)}
    for role, table in SIGNUP_ENTITY.items():
        rows = numbered(_entity_rows(accounts.filter(F.col("role") == role), table), table)
        out[table] = _conform(rows, table, as_of).drop("seq")
    return out


# ------------------------------------------------------------------ deletes

def delete_rows(tables: dict[str, DataFrame], name: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete donors or hospitals by key where no restricting row refers to them.

    A deleted hospital's camps keep their rows with a NULL partner hospital.
    Returns the new table, the camps table (for hospitals) and the refusals.
    """
    key = KEYS[name]
    kind = {"donor": "donor", "hospital": "hospital"}[name]
    decided = deletable_records(tables["donor"], tables["donation"], tables["appointment"], tables["hospital"],
                                tables["blood_request"], tables["invoice"]).filter(F.col("record_type") == kind)
    asked = keys.select(key).distinct().join(decided.select(F.col("record_id").alias(key), "deletable", "reason"), key, "left")
    refused = asked.filter(~F.coalesce("deletable", F.lit(False))).select(
        key, F.coalesce("reason", F.lit("unknown_key")).alias("reason"))
    gone = asked.filter("deletable").select(key)
    out = {name: tables[name].join(gone, key, "left_anti"), "refused": refused}
    if name == "hospital":
        out["donation_camp"] = unlinked_camps(tables["donation_camp"], gone)
    return out


def unlinked_camps(camps: DataFrame, gone: DataFrame) -> DataFrame:
    """All camps; those of the hospitals in ``gone`` have no partner hospital any more."""
    rows = camps.join(gone.select("hospital_id").withColumn("_gone", F.lit(True)), "hospital_id", "left")
    return rows.withColumn("hospital_id", F.when(F.col("_gone").isNull(), F.col("hospital_id"))).select(*camps.columns)


def purge_records(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete every donor and hospital that no record holds back, and unlink deleted hospitals from their camps.

    Returns the new ``donor``, ``hospital`` and ``donation_camp`` tables and
    ``refused``: record_type, record_id and the reason to keep it.
    """
    decided = deletable_records(tables["donor"], tables["donation"], tables["appointment"], tables["hospital"],
                                tables["blood_request"], tables["invoice"])
    gone = lambda kind: decided.where((F.col("record_type") == kind) & F.col("deletable")).select(F.col("record_id").alias(f"{kind}_id"))
    return {
        "donor": tables["donor"].join(gone("donor"), "donor_id", "left_anti"),
        "hospital": tables["hospital"].join(gone("hospital"), "hospital_id", "left_anti"),
        "donation_camp": unlinked_camps(tables["donation_camp"], gone("hospital")),
        "refused": decided.where(~F.col("deletable")).drop("deletable"),
    }


def purge_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows_before, deleted, unlinked (camps that lost their hospital) and rows_after."""
    def counts(tables: dict[str, DataFrame], suffix: str) -> DataFrame:
        linked = lambda name: F.count("hospital_id") if name == "donation_camp" else F.lit(0).cast("long")
        parts = [tables[n].agg(F.count(F.lit(1)).alias(f"rows_{suffix}"), linked(n).alias(f"_linked_{suffix}")).select(F.lit(n).alias("table_name"), "*")
                 for n in ("donor", "hospital", "donation_camp")]
        return reduce(DataFrame.unionByName, parts)

    rows = counts(before, "before").join(counts(after, "after"), "table_name")
    return rows.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("deleted"),
                       (F.col("_linked_before") - F.col("_linked_after")).alias("unlinked"), "rows_after")


def lapsed_requests(blood_request: DataFrame, hospital: DataFrame, as_of) -> DataFrame:
    """Pending requests whose due date has passed, with the address to tell: NULL where the hospital has none."""
    late = F.datediff(F.lit(as_of), "required_by_date")
    lapsed = blood_request.where((F.col("status") == "Pending") & (late > 0))
    told = hospital.select("hospital_id", F.when(~is_blank("email"), F.col("email")).alias("recipient"))
    return lapsed.join(told, "hospital_id", "left").select("request_id", "hospital_id", "units_required", late.alias("days_overdue"), "recipient")


# ------------------------------------------------------------------ request decisions

def reject_requests(blood_request: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject the requests named in ``decisions`` (request_id, seq), whatever their status.

    Rejection neither restocks nor voids an invoice.  Returns the new
    request table and one row per applied rejection with the earlier status.
    """
    asked = decisions.groupBy("request_id").agg(F.max("seq").alias("seq"))
    j = blood_request.join(asked, "request_id", "left")
    hit = F.col("seq").isNotNull()
    table = j.select(*[F.when(hit, F.lit("Rejected")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
                       for c in blood_request.columns])
    applied = j.filter(hit).select("request_id", "seq", F.col("status").alias("earlier_status"))
    return table, applied
