-- Pending requests in serving order.
SELECT (row_number() OVER (ORDER BY CASE urgency WHEN 'Critical' THEN 1 WHEN 'Urgent' THEN 2 WHEN 'Normal' THEN 3 ELSE 0 END, r.required_by_date ASC NULLS FIRST, r.request_id))::BIGINT AS position,
       r.request_id, h.name AS hospital_name, h.city, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] AS group_name, r.units_required,
       r.urgency, r.required_by_date, r.request_date
FROM blood_request r JOIN hospital h USING (hospital_id)
WHERE r.status = 'Pending'
