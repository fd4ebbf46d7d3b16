-- Stock bands per group under the inventory page's and the dashboard's bounds.
WITH g AS (SELECT i::BIGINT AS blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][i] AS group_name FROM range(1, 9) t(i)),
s AS (SELECT blood_group_id, sum(units_available) AS total_units FROM blood_inventory GROUP BY blood_group_id),
t AS (SELECT g.blood_group_id, g.group_name, CAST(coalesce(s.total_units, 0) AS DECIMAL(16,2)) AS total_units
      FROM g LEFT JOIN s USING (blood_group_id))
SELECT blood_group_id, group_name, total_units,
       CASE WHEN total_units <= 3 THEN 'Critical' WHEN total_units <= 7 THEN 'Low' ELSE 'Good' END AS page_level,
       CASE WHEN total_units <= 5 THEN 'Critical' WHEN total_units <= 15 THEN 'Low' ELSE 'Good' END AS dashboard_level,
       total_units <= 5 AS alert
FROM t
