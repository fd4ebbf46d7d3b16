-- Rows read and distinct rows written per table.
WITH c AS (
SELECT 'user_account' AS table_name, (SELECT count(*) FROM user_account)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_account))::BIGINT AS rows_written
UNION ALL
SELECT 'donor' AS table_name, (SELECT count(*) FROM donor)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM donor))::BIGINT AS rows_written
UNION ALL
SELECT 'hospital' AS table_name, (SELECT count(*) FROM hospital)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital))::BIGINT AS rows_written
UNION ALL
SELECT 'ngo' AS table_name, (SELECT count(*) FROM ngo)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM ngo))::BIGINT AS rows_written
UNION ALL
SELECT 'blood_inventory' AS table_name, (SELECT count(*) FROM blood_inventory)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM blood_inventory))::BIGINT AS rows_written
UNION ALL
SELECT 'donation' AS table_name, (SELECT count(*) FROM donation)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM donation))::BIGINT AS rows_written
UNION ALL
SELECT 'blood_request' AS table_name, (SELECT count(*) FROM blood_request)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM blood_request))::BIGINT AS rows_written
UNION ALL
SELECT 'request_fulfillment' AS table_name, (SELECT count(*) FROM request_fulfillment)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM request_fulfillment))::BIGINT AS rows_written
UNION ALL
SELECT 'invoice' AS table_name, (SELECT count(*) FROM invoice)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice))::BIGINT AS rows_written
UNION ALL
SELECT 'appointment' AS table_name, (SELECT count(*) FROM appointment)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment))::BIGINT AS rows_written
UNION ALL
SELECT 'donation_camp' AS table_name, (SELECT count(*) FROM donation_camp)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM donation_camp))::BIGINT AS rows_written
UNION ALL
SELECT 'audit_log' AS table_name, (SELECT count(*) FROM audit_log)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log))::BIGINT AS rows_written)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS repeats_dropped FROM c
