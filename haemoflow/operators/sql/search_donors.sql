-- Eligible donors whose name, phone or e-mail contains 'an', ignoring case and accents.
SELECT donor_id, first_name, last_name, phone, email, blood_group_id, is_eligible
FROM donor
WHERE (strip_accents(lower(first_name)) LIKE '%an%' OR strip_accents(lower(last_name)) LIKE '%an%'
       OR strip_accents(lower(phone)) LIKE '%an%' OR coalesce(strip_accents(lower(email)) LIKE '%an%', false))
  AND is_eligible = true
