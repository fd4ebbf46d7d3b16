-- First failed account rule per account.
WITH t AS (SELECT user_id, regexp_replace(full_name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS n, regexp_replace(username, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS u, email, regexp_replace(email, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS e, role,
                  phone, regexp_replace(phone, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS p FROM user_account),
r AS (SELECT user_id, CASE
        WHEN n IS NULL OR length(n) < 2 OR length(n) > 100 THEN 'name_length'
        WHEN regexp_matches(n, '[^A-Za-z\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}.''\-]') THEN 'name_chars'
        WHEN u IS NULL OR length(u) < 3 OR length(u) > 50 THEN 'username_length'
        WHEN regexp_matches(u, '[^A-Za-z0-9._]') THEN 'username_chars'
        WHEN email IS NOT NULL AND NOT regexp_matches(e, '^[^@\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$') THEN 'email'
        WHEN role IS NULL OR role NOT IN ('Super Admin', 'Staff', 'Donor', 'Hospital', 'NGO') THEN 'role'
        WHEN phone IS NOT NULL AND NOT regexp_matches(p, '^[6-9][0-9]{9}$') THEN 'phone'
      END AS reason FROM t)
SELECT user_id, reason IS NULL AS valid, reason FROM r
