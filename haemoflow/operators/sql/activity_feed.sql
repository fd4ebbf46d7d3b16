-- Three latest donations plus three latest requests, then the latest five of those.
WITH d AS (SELECT DISTINCT * FROM donation),
dn AS (SELECT 'donation' AS type, 0 AS tie, donation_id AS record_id, donation_date AS activity_date,
              o.first_name || ' ' || o.last_name AS actor,
              units_donated::VARCHAR || ' units of ' || ['A+','A-','B+','B-','AB+','AB-','O+','O-'][d.blood_group_id] AS detail
       FROM d JOIN donor o USING (donor_id) ORDER BY donation_date DESC, donation_id DESC LIMIT 3),
rq AS (SELECT 'request' AS type, 1 AS tie, request_id AS record_id, request_date AS activity_date, h.name AS actor,
              units_required::VARCHAR || ' units ' || ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] || ' — ' || status AS detail
       FROM blood_request r JOIN hospital h USING (hospital_id) ORDER BY request_date DESC, request_id DESC LIMIT 3),
b AS (SELECT * FROM dn UNION ALL SELECT * FROM rq)
SELECT (row_number() OVER (ORDER BY activity_date DESC, tie, record_id DESC))::INT AS position, type, record_id,
       activity_date, actor, detail
FROM b ORDER BY activity_date DESC, tie, record_id DESC LIMIT 5
