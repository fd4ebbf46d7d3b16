-- Per blood group: total units over every batch and the earliest expiry.
WITH g AS (SELECT i::BIGINT AS blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][i] AS group_name FROM range(1, 9) t(i)),
s AS (SELECT blood_group_id, sum(units_available) AS total_units, min(expiry_date) AS earliest_expiry
      FROM blood_inventory GROUP BY blood_group_id)
SELECT g.blood_group_id, g.group_name, CAST(coalesce(s.total_units, 0) AS DECIMAL(16,2)) AS total_units,
       s.earliest_expiry
FROM g LEFT JOIN s USING (blood_group_id)
