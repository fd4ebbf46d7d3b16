-- Audited actions per 15-minute UTC window and action, once per log_id.
WITH a AS (SELECT DISTINCT log_id, user_id, action, created_at FROM audit_log)
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start, action, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE action IN ('LOGIN_FAILED', 'LOGIN_LOCKED'))::BIGINT AS failures
FROM a GROUP BY 1, 2
