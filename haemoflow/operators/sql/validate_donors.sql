-- First failed donor rule per donor (staff entry rules plus the signup age rule).
WITH r AS (SELECT donor_id, CASE
        WHEN first_name IS NULL OR length(regexp_replace(first_name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'first_name_missing'
        WHEN last_name IS NULL OR length(regexp_replace(last_name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'last_name_missing'
        WHEN date_of_birth IS NULL THEN 'birth_date_missing'
        WHEN gender IS NULL OR gender NOT IN ('Male', 'Female', 'Other') THEN 'gender'
        WHEN phone IS NULL OR NOT regexp_matches(regexp_replace(phone, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '^[6-9][0-9]{9}$') THEN 'phone'
        WHEN blood_group_id IS NULL OR blood_group_id NOT BETWEEN 1 AND 8 THEN 'blood_group'
        WHEN floor((DATE '2026-12-01' - date_of_birth) / 365.25) < 18
          OR floor((DATE '2026-12-01' - date_of_birth) / 365.25) > 65 THEN 'age'
      END AS reason FROM donor)
SELECT donor_id, reason IS NULL AS valid, reason FROM r
