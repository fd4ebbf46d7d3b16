-- Approved donations and units per donation group.
WITH g AS (SELECT i::BIGINT AS blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][i] AS group_name FROM range(1, 9) t(i)),
d AS (SELECT DISTINCT * FROM donation),
a AS (SELECT blood_group_id, count(*) AS donations, sum(units_donated) AS units
      FROM d WHERE status = 'Approved' GROUP BY blood_group_id)
SELECT g.blood_group_id, g.group_name, coalesce(a.donations, 0)::BIGINT AS donations,
       CAST(a.units AS DECIMAL(14,2)) AS units
FROM g LEFT JOIN a USING (blood_group_id)
