-- A payment order for every unpaid invoice.
SELECT invoice_id, hospital_id, round(amount * 100)::BIGINT AS amount_paise, 'INR' AS currency,
       'invoice_' || invoice_id::VARCHAR AS receipt
FROM invoice WHERE status IN ('Pending', 'Overdue')
