-- Directory totals by role and locked accounts.
WITH dir AS (SELECT u.* FROM user_account u LEFT JOIN donor d ON d.user_id = u.user_id
             LEFT JOIN hospital h ON h.user_id = u.user_id LEFT JOIN ngo n ON n.user_id = u.user_id)
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE role = 'Donor')::BIGINT AS donors,
       count(*) FILTER (WHERE role = 'Hospital')::BIGINT AS hospitals, count(*) FILTER (WHERE role = 'NGO')::BIGINT AS ngos,
       count(*) FILTER (WHERE locked_until > TIMESTAMPTZ '2026-12-01 00:00:00+00')::BIGINT AS locked
FROM dir
