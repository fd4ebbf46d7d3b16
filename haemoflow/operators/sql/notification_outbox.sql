-- One notification per created, approved or rejected request whose hospital has an e-mail.
WITH j AS (SELECT r.*, h.email AS recipient FROM blood_request r JOIN hospital h USING (hospital_id)
           WHERE h.email IS NOT NULL AND length(regexp_replace(h.email, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) > 0),
e AS (SELECT *, 'Created' AS action FROM j
      UNION ALL SELECT *, 'Approved' FROM j WHERE status IN ('Approved', 'Fulfilled')
      UNION ALL SELECT *, 'Rejected' FROM j WHERE status = 'Rejected')
SELECT request_id, action, recipient, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name, units_required,
       CASE WHEN action = 'Created' THEN urgency END AS urgency,
       CASE WHEN action = 'Created' THEN purpose END AS purpose
FROM e
