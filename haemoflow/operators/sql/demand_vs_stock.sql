-- Pending demand against unexpired stock per group.
WITH g AS (SELECT i::BIGINT AS blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][i] AS group_name FROM range(1, 9) t(i)),
dm AS (SELECT blood_group_id, count(*) AS n, sum(units_required) AS u FROM blood_request
       WHERE status = 'Pending' GROUP BY blood_group_id),
st AS (SELECT blood_group_id, sum(units_available) AS u FROM blood_inventory
       WHERE expiry_date > DATE '2026-12-01' GROUP BY blood_group_id)
SELECT g.blood_group_id, g.group_name, coalesce(dm.n, 0)::BIGINT AS pending_requests,
       CAST(coalesce(dm.u, 0) AS DECIMAL(18,2)) AS pending_units,
       CAST(coalesce(st.u, 0) AS DECIMAL(18,2)) AS usable_units,
       CAST(greatest(0, coalesce(dm.u, 0) - coalesce(st.u, 0)) AS DECIMAL(18,2)) AS shortfall
FROM g LEFT JOIN dm USING (blood_group_id) LEFT JOIN st USING (blood_group_id)
