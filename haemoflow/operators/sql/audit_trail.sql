-- The fifty latest audit entries with user names and an action class.
WITH a AS (SELECT DISTINCT * FROM audit_log),
t AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, log_id DESC) AS position FROM a)
SELECT t.position::INT AS position, t.log_id, t.created_at, t.user_id, u.username, u.full_name, t.action,
       CASE WHEN t.action LIKE '%LOGIN_SUCCESS%' THEN 'login' WHEN t.action LIKE '%LOGOUT%' THEN 'logout'
            WHEN t.action LIKE '%FAILED%' OR t.action LIKE '%LOCKED%' THEN 'failed'
            WHEN t.action LIKE '%SIGNUP%' THEN 'signup' ELSE 'admin' END AS class,
       t.entity_type, t.entity_id, t.details, t.ip_address
FROM t LEFT JOIN user_account u ON u.user_id = t.user_id
WHERE t.position <= 50
