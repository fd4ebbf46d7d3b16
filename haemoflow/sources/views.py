"""The standing SQL views over the tables of one folder.

The views keep their SQL text with the folder's paths in it, so each query reads
the tables as they are by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haemoflow.policy import GROUP_NAMES
from haemoflow.sources.schemas import TABLES
from haemoflow.sources.tables import table_path

# {group} names the blood group of the row's blood_group_id; {donor} and so on stand for the tables.
VIEWS = {
    "vw_blood_stock": """
        SELECT blood_group_id, {group} AS group_name, coalesce(total, 0) AS total_units, earliest_expiry
        FROM (SELECT explode(sequence(1L, {groups}L)) AS blood_group_id)
        LEFT JOIN (SELECT blood_group_id, sum(units_available) AS total, min(expiry_date) AS earliest_expiry
                   FROM {blood_inventory} GROUP BY blood_group_id) USING (blood_group_id)""",
    "vw_donor_history": """
        SELECT donor_id, concat(first_name, ' ', last_name) AS donor_name, {group} AS group_name,
               donation_date, units_donated, status, donated_at_location
        FROM (SELECT DISTINCT donation_id, donor_id, donation_date, units_donated, status, donated_at_location FROM {donation})
        JOIN (SELECT donor_id, first_name, last_name, blood_group_id FROM {donor}) USING (donor_id)""",
    "vw_pending_requests": """
        SELECT request_id, name AS hospital_name, city, {group} AS group_name,
               units_required, urgency, required_by_date, request_date
        FROM {blood_request} JOIN (SELECT hospital_id, name, city FROM {hospital}) USING (hospital_id)
        WHERE status = 'Pending'""",
    "vw_upcoming_camps": """
        SELECT c.*, coalesce(n.name, h.name, 'Self-organized') AS organizer_display_name
        FROM {donation_camp} c LEFT JOIN {ngo} n ON n.ngo_id = c.ngo_id LEFT JOIN {hospital} h ON h.hospital_id = c.hospital_id
        WHERE c.status IN ('Upcoming', 'Ongoing')""",
}


def register_views(spark: SparkSession, base: str) -> DataFrame:
    """Create the views in the session; returns view_name, column_names and rows of each."""
    names = ", ".join(f"'{name}'" for name in GROUP_NAMES)
    parts = {name: f"parquet.`{table_path(base, name)}`" for name in TABLES}
    parts |= {"group": f"try_element_at(array({names}), cast(blood_group_id AS int))", "groups": len(GROUP_NAMES)}
    found = []
    for view, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text.format(**parts)}")
        columns = ", ".join(f"'{c}'" for c in spark.table(view).columns)
        found.append(f"SELECT '{view}' AS view_name, array({columns}) AS column_names, count(*) AS rows FROM {view}")
    return spark.sql(" UNION ALL ".join(found))
