-- Requests with hospital name, e-mail, city and group.
SELECT r.request_id, r.hospital_id, h.name AS hospital_name, h.email AS hospital_email, h.city,
       ['A+','A-','B+','B-','AB+','AB-','O+','O-'][r.blood_group_id] AS group_name, r.units_required, r.urgency, r.status, r.request_date,
       r.required_by_date, r.purpose
FROM blood_request r JOIN hospital h USING (hospital_id)
