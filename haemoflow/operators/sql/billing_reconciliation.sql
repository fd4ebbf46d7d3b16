-- Billing records that break the rules.
WITH fr AS (SELECT f.fulfillment_id, f.request_id, f.units_provided, r.hospital_id AS req_hospital,
                   CAST(f.units_provided * 1500.00 AS DECIMAL(18,2)) AS expected
            FROM request_fulfillment f LEFT JOIN blood_request r USING (request_id)),
inv AS (SELECT *, nullif(regexp_replace(payment_reference, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '') AS ref FROM invoice),
shared AS (SELECT ref FROM inv WHERE ref IS NOT NULL GROUP BY ref HAVING count(*) > 1),
j AS (SELECT i.*, fr.request_id AS freq, fr.req_hospital, fr.expected, fr.fulfillment_id AS ffid,
             i.ref IN (SELECT ref FROM shared) AS reused
      FROM inv i LEFT JOIN fr ON fr.fulfillment_id = i.fulfillment_id)
SELECT 'missing_invoice' AS issue, fulfillment_id AS record_id, req_hospital AS hospital_id,
       NULL::DECIMAL(10,2) AS amount, expected AS expected_amount
FROM fr WHERE fulfillment_id NOT IN (SELECT fulfillment_id FROM invoice)
UNION ALL SELECT 'unknown_fulfillment', invoice_id, hospital_id, amount, expected FROM j WHERE ffid IS NULL
UNION ALL SELECT 'amount_mismatch', invoice_id, hospital_id, amount, expected FROM j WHERE ffid IS NOT NULL AND amount <> expected
UNION ALL SELECT 'hospital_mismatch', invoice_id, hospital_id, amount, expected FROM j
          WHERE req_hospital IS NOT NULL AND hospital_id <> req_hospital
UNION ALL SELECT 'paid_without_reference', invoice_id, hospital_id, amount, expected FROM j WHERE status = 'Paid' AND ref IS NULL
UNION ALL SELECT 'reused_reference', invoice_id, hospital_id, amount, expected FROM j WHERE coalesce(reused, false)
