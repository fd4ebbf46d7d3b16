"""New, changed and signed-up rows keep every constraint of their tables; all rows are made up for the test."""

import datetime as dt

from haemoflow.operators import maintenance, quality
from haemoflow.policy import DEFAULT_AS_OF_TS
from haemoflow.sources.schemas import TABLES, schema


def table(spark, name, *rows):
    """Rows given by some of their columns; the others are NULL."""
    fields = schema(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema(name))


def small_tables(spark):
    tables = {n: table(spark, n) for n in TABLES}
    tables["user_account"] = table(
        spark, "user_account",
        {"user_id": 5, "username": "ann", "full_name": "Ann", "role": "Hospital", "email": "ann@x.org"},
        {"user_id": 6, "username": "bob", "full_name": "Bob", "role": "Hospital"})
    tables["hospital"] = table(
        spark, "hospital", {"hospital_id": 3, "user_id": 5, "name": "North", "license_number": "LIC-1", "phone": "100", "city": "A"},
        {"hospital_id": 4, "user_id": 99, "name": "South", "phone": "101", "city": "B"})
    tables["donor"] = table(spark, "donor", {"donor_id": 8, "first_name": "D", "last_name": "E", "phone": "200", "blood_group_id": 1})
    return tables


def reasons(refused):
    return {r.seq: r.reason for r in refused.collect()}


def test_appended_hospitals_and_camps_keep_every_constraint(spark):
    tables = small_tables(spark)
    rows = [(1, 5, "New", "lic-1", "Private", "300"), (2, 77, "New", "L2", "Private", "301"), (3, None, "New", "L3", "Castle", "302"),
            (4, None, None, "L4", None, "303"), (5, None, "x" * 151, "L5", None, "304"), (6, None, "New", "L6", None, "305"),
            (7, None, "New", "l6", None, "306"), (8, 5, "New", None, None, "307")]
    new = spark.createDataFrame(rows, "seq long, user_id long, name string, license_number string, hospital_type string, phone string")
    accepted, refused = maintenance.append_records(tables, "hospital", new, DEFAULT_AS_OF_TS)
    assert {(r.seq, r.hospital_id, r.hospital_type) for r in accepted.collect()} == {(6, 5, "Private"), (8, 6, "Private")}
    assert reasons(refused) == {1: "duplicate_license_number", 2: "unknown_user_id", 3: "unknown_hospital_type", 4: "missing_name",
                                5: "too_long_name", 7: "duplicate_license_number"}
    day = dt.date(2026, 5, 1)
    camps = spark.createDataFrame([(1, "Hospital", 3, day, 5), (2, "Hospital", 9, day, 5), (3, "Hospital", 3, None, 5), (4, "Hospital", 3, day, 50)],
                                  "seq long, organizer_type string, hospital_id long, camp_date date, created_by long")
    camps = camps.selectExpr("*", "'Camp' AS name", "'Hall' AS location")
    accepted, refused = maintenance.append_records(tables, "donation_camp", camps, DEFAULT_AS_OF_TS)
    assert [r.seq for r in accepted.collect()] == [1]
    assert reasons(refused) == {2: "unknown_hospital_id", 3: "missing_camp_date", 4: "unknown_created_by"}


def test_a_profile_changes_in_both_tables_or_in_neither(spark):
    tables = small_tables(spark)
    changes = spark.createDataFrame([(5, 1, "Ann B", "C"), (6, 2, "Bob B", "C"), (99, 3, "Nobody", "C"), (5, 4, None, "D")],
                                    "user_id long, seq long, full_name string, city string")
    accounts, hospitals, refused = maintenance.apply_profile_updates(
        tables["user_account"], tables["hospital"], "hospital_id", changes, ["full_name"], ["city"])
    assert {r.user_id: r.full_name for r in accounts.collect()} == {5: "Ann B", 6: "Bob"}
    assert {r.hospital_id: r.city for r in hospitals.collect()} == {3: "C", 4: "B"}
    assert reasons(refused) == {2: "no_linked_entity", 3: "unknown_account", 4: "missing_full_name"}


def test_a_signup_makes_an_account_and_its_entity_or_nothing(spark):
    born = dt.date(1990, 1, 1)
    rows = [(1, "Donor", "d1", "d1@x.org", "400", born), (2, "Donor", "d2", None, "200", born), (3, "Donor", "d3", None, "402", None),
            (4, "Donor", "d4", None, "400", born), (5, "Hospital", "h1", None, "400", None), (6, "NGO", "n1", None, None, None),
            (7, "NGO", "ANN", None, "403", None), (8, "Pilot", "p1", None, "404", None), (9, "NGO", "n2", None, "400", None)]
    signups = spark.createDataFrame(rows, "seq long, role string, username string, email string, phone string, date_of_birth date")
    signups = signups.selectExpr("*", "'Some One' AS full_name", "'Some' AS first_name", "'One' AS last_name", "'Other' AS gender", "2L AS blood_group_id")
    out = maintenance.onboard_accounts(small_tables(spark), signups, DEFAULT_AS_OF_TS)
    accounts = {r.user_id: r.username for r in out["user_account"].collect()}
    assert accounts == {7: "d1", 8: "h1", 9: "n2"}
    made = {n: [(r.user_id, r[0]) for r in out[n].collect()] for n in ("donor", "hospital", "ngo")}
    assert made == {"donor": [(7, 9)], "hospital": [(8, 5)], "ngo": [(9, 1)]}
    assert reasons(out["refused"]) == {2: "duplicate_phone", 3: "missing_date_of_birth", 4: "duplicate_phone", 6: "missing_phone",
                                       7: "duplicate_username", 8: "role"}


def test_unique_text_is_compared_ignoring_case(spark):
    tables = small_tables(spark)
    tables["user_account"] = tables["user_account"].union(
        table(spark, "user_account", {"user_id": 7, "username": "ANN", "full_name": "A", "role": "NGO"}))
    found = quality.check_integrity({n: tables[n] for n in TABLES}).where("constraint_type = 'unique'").collect()
    assert {(r.constraint_name, r.record_key, r.detail) for r in found} == {("username", 5, "ann"), ("username", 7, "ANN")}
