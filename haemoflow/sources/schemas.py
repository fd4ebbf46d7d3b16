"""Declared schemas of the twelve operational tables.

Ids are bigint, money and units exact decimals, dates ``date`` and times
UTC timestamps.  The first column of each table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "user_account": (
        "user_id bigint, username string, full_name string, role string, email string, phone string, "
        "is_active boolean, failed_login_count int, locked_until timestamp, last_login timestamp, "
        "created_at timestamp"
    ),
    "donor": (
        "donor_id bigint, user_id bigint, first_name string, last_name string, date_of_birth date, "
        "gender string, phone string, email string, address string, blood_group_id bigint, "
        "last_donation_date date, is_eligible boolean, created_at timestamp"
    ),
    "hospital": (
        "hospital_id bigint, user_id bigint, name string, license_number string, hospital_type string, "
        "address string, city string, contact_person string, phone string, email string, "
        "registered_at timestamp"
    ),
    "ngo": (
        "ngo_id bigint, user_id bigint, name string, registration_number string, focus_area string, "
        "address string, city string, contact_person string, phone string, email string, website string, "
        "description string, is_verified boolean, registered_at timestamp"
    ),
    "blood_inventory": (
        "inventory_id bigint, blood_group_id bigint, units_available decimal(6,2), expiry_date date, "
        "last_updated timestamp"
    ),
    "donation": (
        "donation_id bigint, donor_id bigint, blood_group_id bigint, bag_serial_number string, "
        "donation_type string, phlebotomist_id bigint, donation_date date, units_donated decimal(4,2), "
        "weight decimal(5,2), blood_pressure string, hemoglobin_level decimal(4,2), "
        "donated_at_location string, status string, remarks string"
    ),
    "blood_request": (
        "request_id bigint, hospital_id bigint, blood_group_id bigint, patient_name string, "
        "patient_diagnosis string, component_required string, units_required decimal(6,2), "
        "urgency string, status string, crossmatch_required boolean, request_date date, "
        "required_by_date date, purpose string"
    ),
    "request_fulfillment": (
        "fulfillment_id bigint, request_id bigint, inventory_id bigint, units_provided decimal(6,2), "
        "dispatch_temperature decimal(4,2), transport_mode string, fulfilled_at timestamp, "
        "fulfilled_by bigint"
    ),
    "invoice": (
        "invoice_id bigint, hospital_id bigint, fulfillment_id bigint, amount decimal(10,2), "
        "status string, issued_date timestamp, payment_reference string"
    ),
    "appointment": (
        "appointment_id bigint, donor_id bigint, scheduled_date date, time_slot string, status string, "
        "location string, notes string, created_at timestamp"
    ),
    "donation_camp": (
        "camp_id bigint, organizer_type string, ngo_id bigint, hospital_id bigint, name string, "
        "location string, city string, camp_date date, start_time string, end_time string, "
        "expected_donors int, actual_donors int, units_collected decimal(6,2), contact_person string, "
        "contact_phone string, status string, description string, created_by bigint, created_at timestamp"
    ),
    "audit_log": (
        "log_id bigint, user_id bigint, action string, entity_type string, entity_id bigint, "
        "details string, ip_address string, created_at timestamp"
    ),
}

TABLES = tuple(DDL)

# Events that other systems send, with their own keys.
FEEDS = {
    "payment_callback": (
        "callback_id bigint, hospital_id bigint, invoice_id bigint, order_ref string, payment_ref string, "
        "signature string, received_at timestamp"
    ),
    "code_event": "event_id bigint, code_key string, kind string, code string, created_at timestamp",
}

# Key column of each table (its first column).
KEYS = {name: ddl.split(" ", 1)[0] for name, ddl in DDL.items()}

# Tables whose extracts may repeat a whole row; all other keys are unique.
REPEATING = ("donation", "audit_log", *FEEDS)


def schema(name: str) -> StructType:
    """The StructType of one table or feed."""
    return StructType.fromDDL((DDL | FEEDS)[name])
