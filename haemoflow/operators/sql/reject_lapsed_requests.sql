-- Pending requests due before the reporting date, with the hospital's address.
SELECT r.request_id, r.hospital_id, r.units_required, DATE '2026-12-01' - r.required_by_date AS days_overdue,
       CASE WHEN trim(h.email, e' \t\n\r') <> '' THEN h.email END AS recipient
FROM blood_request r LEFT JOIN hospital h USING (hospital_id)
WHERE r.status = 'Pending' AND r.required_by_date < DATE '2026-12-01'
