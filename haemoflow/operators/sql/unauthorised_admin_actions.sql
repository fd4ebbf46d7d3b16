-- Admin actions by accounts not logged in as Super Admin at that moment, or on the actor's own account.
WITH a AS (SELECT DISTINCT * FROM audit_log),
s AS (SELECT *, last_value(CASE WHEN action IN ('LOGIN_SUCCESS', 'LOGOUT') THEN log_id END IGNORE NULLS)
             OVER (PARTITION BY user_id ORDER BY created_at, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_id FROM a),
j AS (SELECT s.*, l.action = 'LOGIN_SUCCESS' AND s.user_id IS NOT NULL AS logged_in,
             CASE WHEN l.action = 'LOGIN_SUCCESS' AND s.user_id IS NOT NULL AND starts_with(l.details, 'Role: ')
                  THEN nullif(substr(l.details, 7), '') END AS session_role
      FROM s LEFT JOIN a l ON l.log_id = s.last_id
      WHERE s.action IN ('USER_ACTIVATED', 'USER_DEACTIVATED', 'USER_UNLOCKED', 'ADMIN_PASSWORD_RESET', 'ROLE_CHANGE', 'DB_BACKUP_GENERATED')),
r AS (SELECT *, CASE WHEN NOT coalesce(logged_in, false) THEN 'not_logged_in'
                     WHEN session_role IS DISTINCT FROM 'Super Admin' THEN 'not_super_admin'
                     WHEN action IN ('USER_ACTIVATED', 'USER_DEACTIVATED', 'ROLE_CHANGE') AND entity_id = user_id THEN 'own_account' END AS reason FROM j)
SELECT log_id, created_at, user_id, action, entity_id, session_role, reason FROM r WHERE reason IS NOT NULL
