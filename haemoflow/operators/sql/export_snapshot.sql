-- Rows per table and month of a snapshot (facts by month, dimensions whole).
SELECT 'user_account' AS table_name, NULL::VARCHAR AS month, count(*)::BIGINT AS rows FROM user_account
UNION ALL
SELECT 'donor' AS table_name, NULL::VARCHAR AS month, count(*)::BIGINT AS rows FROM donor
UNION ALL
SELECT 'hospital' AS table_name, NULL::VARCHAR AS month, count(*)::BIGINT AS rows FROM hospital
UNION ALL
SELECT 'ngo' AS table_name, NULL::VARCHAR AS month, count(*)::BIGINT AS rows FROM ngo
UNION ALL
SELECT 'blood_inventory' AS table_name, NULL::VARCHAR AS month, count(*)::BIGINT AS rows FROM blood_inventory
UNION ALL
SELECT 'donation' AS table_name, strftime(donation_date, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM donation GROUP BY 2
UNION ALL
SELECT 'blood_request' AS table_name, strftime(request_date, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM blood_request GROUP BY 2
UNION ALL
SELECT 'request_fulfillment' AS table_name, strftime(fulfilled_at, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM request_fulfillment GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, strftime(issued_date, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM invoice GROUP BY 2
UNION ALL
SELECT 'appointment' AS table_name, strftime(scheduled_date, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM appointment GROUP BY 2
UNION ALL
SELECT 'donation_camp' AS table_name, strftime(camp_date, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM donation_camp GROUP BY 2
UNION ALL
SELECT 'audit_log' AS table_name, strftime(created_at, '%Y-%m') AS month, count(*)::BIGINT AS rows FROM audit_log GROUP BY 2
