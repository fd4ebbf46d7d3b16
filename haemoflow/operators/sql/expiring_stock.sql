-- Non-empty batches expiring within seven days of the reporting date, per group.
SELECT blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name, count(*)::BIGINT AS batches,
       CAST(sum(units_available) AS DECIMAL(18,2)) AS units, min(expiry_date) AS earliest_expiry
FROM blood_inventory
WHERE units_available > 0 AND expiry_date > DATE '2026-12-01' AND expiry_date <= DATE '2026-12-01' + 7
GROUP BY blood_group_id
