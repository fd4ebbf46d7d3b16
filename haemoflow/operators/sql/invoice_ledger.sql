-- Invoices with fulfilment, request and group details.
SELECT i.invoice_id, '#INV-' || lpad(i.invoice_id::VARCHAR, greatest(4, length(i.invoice_id::VARCHAR))::INTEGER, '0') AS label,
       i.hospital_id, i.amount, i.status, i.issued_date, f.units_provided, f.fulfilled_at, f.transport_mode,
       f.request_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] AS group_name, coalesce(i.status IN ('Pending', 'Overdue'), false) AS payable
FROM invoice i JOIN request_fulfillment f USING (fulfillment_id) JOIN blood_request r ON r.request_id = f.request_id
