-- Key values held by more than one row, with copies and distinct versions.
WITH d AS (SELECT donation_id AS k, count(*) AS copies, count(DISTINCT d) AS versions FROM donation d GROUP BY 1),
a AS (SELECT log_id AS k, count(*) AS copies, count(DISTINCT a) AS versions FROM audit_log a GROUP BY 1),
x AS (
  SELECT 'user_account' AS table_name, user_id AS k, count(*) AS copies, count(DISTINCT t) AS versions FROM user_account t GROUP BY 2
  UNION ALL SELECT 'donor', donor_id, count(*), count(DISTINCT t) FROM donor t GROUP BY 2
  UNION ALL SELECT 'hospital', hospital_id, count(*), count(DISTINCT t) FROM hospital t GROUP BY 2
  UNION ALL SELECT 'ngo', ngo_id, count(*), count(DISTINCT t) FROM ngo t GROUP BY 2
  UNION ALL SELECT 'blood_inventory', inventory_id, count(*), count(DISTINCT t) FROM blood_inventory t GROUP BY 2
  UNION ALL SELECT 'donation', k, copies, versions FROM d
  UNION ALL SELECT 'blood_request', request_id, count(*), count(DISTINCT t) FROM blood_request t GROUP BY 2
  UNION ALL SELECT 'request_fulfillment', fulfillment_id, count(*), count(DISTINCT t) FROM request_fulfillment t GROUP BY 2
  UNION ALL SELECT 'invoice', invoice_id, count(*), count(DISTINCT t) FROM invoice t GROUP BY 2
  UNION ALL SELECT 'appointment', appointment_id, count(*), count(DISTINCT t) FROM appointment t GROUP BY 2
  UNION ALL SELECT 'donation_camp', camp_id, count(*), count(DISTINCT t) FROM donation_camp t GROUP BY 2
  UNION ALL SELECT 'audit_log', k, copies, versions FROM a)
SELECT table_name, k AS key_value, copies::BIGINT AS copies, versions::BIGINT AS versions FROM x WHERE copies > 1
