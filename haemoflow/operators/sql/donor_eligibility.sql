-- Eligibility, days since last donation, countdown and age per donor.
SELECT donor_id,
       (last_donation_date IS NULL OR DATE '2026-12-01' - last_donation_date > 58) AND coalesce(is_eligible, false) AS eligible,
       (DATE '2026-12-01' - last_donation_date)::INT AS days_since,
       (CASE WHEN last_donation_date IS NULL THEN 0
             ELSE greatest(0, 58 - (DATE '2026-12-01' - last_donation_date)) END)::INT AS countdown,
       floor((DATE '2026-12-01' - date_of_birth) / 365.25)::INT AS age
FROM donor
