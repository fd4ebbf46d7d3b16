-- Accounts with failed logins, most first, with whether each is locked now.
SELECT (row_number() OVER (ORDER BY failed_login_count DESC, user_id))::BIGINT AS position, user_id, username,
       full_name, role, failed_login_count, locked_until,
       coalesce(locked_until > TIMESTAMPTZ '2026-12-01 00:00:00+00', false) AS locked_now
FROM user_account WHERE failed_login_count > 0
