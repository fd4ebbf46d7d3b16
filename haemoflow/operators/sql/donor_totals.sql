-- Per donor: donations and units in any status, scheduled appointments.
WITH d AS (SELECT DISTINCT * FROM donation),
dd AS (SELECT donor_id, count(*) AS n, sum(units_donated) AS u FROM d GROUP BY donor_id),
a AS (SELECT donor_id, count(*) AS s FROM appointment WHERE status = 'Scheduled' GROUP BY donor_id)
SELECT r.donor_id, coalesce(dd.n, 0)::BIGINT AS donations, CAST(coalesce(dd.u, 0) AS DECIMAL(14,2)) AS units,
       coalesce(a.s, 0)::BIGINT AS scheduled_appointments
FROM donor r LEFT JOIN dd USING (donor_id) LEFT JOIN a USING (donor_id)
