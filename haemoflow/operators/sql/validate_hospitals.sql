-- First failed hospital rule per hospital.
WITH r AS (SELECT hospital_id, CASE
        WHEN name IS NULL OR length(regexp_replace(name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'name_missing'
        WHEN phone IS NULL OR length(regexp_replace(phone, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'phone_missing'
      END AS reason FROM hospital)
SELECT hospital_id, reason IS NULL AS valid, reason FROM r
