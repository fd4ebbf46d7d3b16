-- The ten latest donations and requests as activity lines.
WITH d AS (SELECT DISTINCT * FROM donation),
dn AS (SELECT 'Donation' AS type, row_number() OVER (ORDER BY donation_date DESC, donation_id DESC) AS position,
              donation_id AS record_id, donation_date AS activity_date, o.first_name || ' ' || o.last_name AS actor,
              status AS detail
       FROM d JOIN donor o USING (donor_id)),
rq AS (SELECT 'Request' AS type, row_number() OVER (ORDER BY request_date DESC, request_id DESC) AS position,
              request_id AS record_id, request_date AS activity_date, h.name AS actor,
              ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] || ' - ' || status AS detail
       FROM blood_request r JOIN hospital h USING (hospital_id))
SELECT type, position::INT AS position, record_id, activity_date, actor, detail FROM dn WHERE position <= 10
UNION ALL
SELECT type, position::INT AS position, record_id, activity_date, actor, detail FROM rq WHERE position <= 10
