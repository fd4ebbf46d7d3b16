-- Units left in batches that expired on or before the reporting date, per group and expiry month.
SELECT blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name,
       strftime(expiry_date, '%Y-%m') AS month, count(*)::BIGINT AS batches,
       CAST(sum(units_available) AS DECIMAL(18,2)) AS units
FROM blood_inventory
WHERE expiry_date <= DATE '2026-12-01' AND units_available > 0
GROUP BY 1, 2, 3
