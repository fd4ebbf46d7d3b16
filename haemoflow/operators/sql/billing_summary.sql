-- Invoices, pending and paid amounts per hospital.
SELECT hospital_id, count(*)::BIGINT AS invoices,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Pending'), 0) AS DECIMAL(20,2)) AS pending_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Paid'), 0) AS DECIMAL(20,2)) AS paid_amount
FROM invoice GROUP BY hospital_id
