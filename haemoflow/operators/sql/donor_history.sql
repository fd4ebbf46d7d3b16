-- Every donation with its donor's name and the donor's current group.
WITH d AS (SELECT DISTINCT * FROM donation)
SELECT d.donation_id, d.donor_id, r.first_name || ' ' || r.last_name AS donor_name,
       ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] AS group_name, d.donation_date, d.units_donated, d.status, d.donated_at_location
FROM d JOIN donor r USING (donor_id)
