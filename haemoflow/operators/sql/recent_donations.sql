-- The twenty latest donations.
WITH d AS (SELECT DISTINCT * FROM donation),
r AS (SELECT d.*, o.first_name || ' ' || o.last_name AS donor_name,
             row_number() OVER (ORDER BY donation_date DESC, donation_id DESC) AS position
      FROM d JOIN donor o USING (donor_id))
SELECT position::INT AS position, donation_id, donor_name, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name, donation_date,
       units_donated, status, donated_at_location
FROM r WHERE position <= 20
