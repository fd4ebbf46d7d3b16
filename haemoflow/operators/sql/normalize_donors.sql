-- Donor rows trimmed, blanks to NULL, default flag and normalised e-mail.
WITH t AS (SELECT donor_id, regexp_replace(first_name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS first_name, regexp_replace(last_name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS last_name, regexp_replace(phone, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS phone,
                  nullif(regexp_replace(email, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '') AS e, nullif(regexp_replace(address, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '') AS address,
                  coalesce(is_eligible, true) AS is_eligible FROM donor),
l AS (SELECT *, lower(e) AS le FROM t)
SELECT donor_id, first_name, last_name, phone,
       CASE WHEN le LIKE '%@%' AND split_part(le, '@', -1) IN ('gmail.com', 'googlemail.com')
            THEN replace(split_part(split_part(le, '@', 1), '+', 1), '.', '') || '@gmail.com' ELSE le END AS email,
       address, is_eligible
FROM l
