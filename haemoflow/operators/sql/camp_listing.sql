-- Active camps by date and the latest twenty past camps, with organiser names.
WITH c AS (SELECT c.*, n.name AS ngo_name_, coalesce(n.name, h.name, 'Self-organized') AS organizer
           FROM donation_camp c LEFT JOIN ngo n ON n.ngo_id = c.ngo_id
           LEFT JOIN hospital h ON h.hospital_id = c.hospital_id),
a AS (SELECT 'active' AS phase, (row_number() OVER (ORDER BY camp_date, camp_id))::INT AS position,
             camp_id, name, camp_date, status, organizer, coalesce(ngo_name_, '') AS ngo_name
      FROM c WHERE status IN ('Upcoming', 'Ongoing')),
p AS (SELECT 'past' AS phase, (row_number() OVER (ORDER BY camp_date DESC, camp_id DESC))::INT AS position,
             camp_id, name, camp_date, status, organizer, NULL::VARCHAR AS ngo_name
      FROM c WHERE status IN ('Completed', 'Cancelled'))
SELECT * FROM a UNION ALL SELECT * FROM p WHERE position <= 20
