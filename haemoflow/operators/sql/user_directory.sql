-- Accounts with linked entity ids and their state on the reporting date.
SELECT u.user_id, u.username, u.full_name, u.role, u.email, d.donor_id, h.hospital_id, n.ngo_id,
       CASE WHEN u.locked_until > TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'Locked'
            WHEN NOT coalesce(u.is_active, false) THEN 'Disabled' ELSE 'Active' END AS state
FROM user_account u LEFT JOIN donor d ON d.user_id = u.user_id LEFT JOIN hospital h ON h.user_id = u.user_id
LEFT JOIN ngo n ON n.user_id = u.user_id
