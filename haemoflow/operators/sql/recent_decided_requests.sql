-- The fifteen latest requests that are no longer pending.
WITH r AS (SELECT r.*, h.name AS hospital_name, row_number() OVER (ORDER BY request_date DESC, request_id DESC) AS position
           FROM blood_request r JOIN hospital h USING (hospital_id) WHERE r.status IS NOT NULL AND r.status <> 'Pending')
SELECT position::INT AS position, request_id, hospital_name, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name, units_required,
       urgency, status, request_date
FROM r WHERE position <= 15
