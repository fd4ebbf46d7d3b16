-- Certificate data for every collected, tested or approved donation.
WITH d AS (SELECT DISTINCT * FROM donation)
SELECT d.donation_id, d.donor_id, r.first_name || ' ' || r.last_name AS donor_name,
       ['A+','A-','B+','B-','AB+','AB-','O+','O-'][d.blood_group_id] AS group_name, d.units_donated,
       strftime(d.donation_date, '%-d %B %Y') AS date_text,
       CASE WHEN d.donated_at_location IS NULL OR d.donated_at_location = '' THEN 'Blood Donation Centre'
            ELSE d.donated_at_location END AS place,
       'DON-' || lpad(d.donation_id::VARCHAR, greatest(5, length(d.donation_id::VARCHAR))::INTEGER, '0') || '-2026' AS certificate_no
FROM d JOIN donor r USING (donor_id)
WHERE d.status IN ('Collected', 'Tested', 'Approved')
