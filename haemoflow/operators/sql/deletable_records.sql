-- Whether each donor and hospital could be deleted, with the first refusal reason.
WITH used AS (SELECT donor_id FROM donation UNION SELECT donor_id FROM appointment),
d AS (SELECT 'donor' AS record_type, donor_id AS record_id,
             CASE WHEN donor_id IN (SELECT donor_id FROM used) THEN 'has_donations_or_appointments' END AS reason
      FROM donor),
h AS (SELECT 'hospital', hospital_id,
             CASE WHEN hospital_id IN (SELECT hospital_id FROM blood_request WHERE status = 'Pending') THEN 'has_pending_requests'
                  WHEN hospital_id IN (SELECT hospital_id FROM blood_request) THEN 'has_requests'
                  WHEN hospital_id IN (SELECT hospital_id FROM invoice) THEN 'has_invoices' END
      FROM hospital),
u AS (SELECT * FROM d UNION ALL SELECT * FROM h)
SELECT record_type, record_id, reason IS NULL AS deletable, reason FROM u
