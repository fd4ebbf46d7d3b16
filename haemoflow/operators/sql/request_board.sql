-- Each hospital's requests by status and urgency with days left and a band.
WITH b AS (SELECT *, (required_by_date - DATE '2026-12-01')::INT AS days_left FROM blood_request)
SELECT hospital_id,
       (row_number() OVER (PARTITION BY hospital_id ORDER BY
          CASE status WHEN 'Pending' THEN 1 WHEN 'Approved' THEN 2 WHEN 'Fulfilled' THEN 3 WHEN 'Rejected' THEN 4 ELSE 0 END,
          CASE urgency WHEN 'Critical' THEN 1 WHEN 'Urgent' THEN 2 WHEN 'Normal' THEN 3 ELSE 0 END, request_id))::INT AS position,
       request_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][blood_group_id] AS group_name, units_required, urgency, status, days_left,
       CASE WHEN days_left <= 2 THEN 'danger' WHEN days_left <= 5 THEN 'warn' WHEN days_left IS NOT NULL THEN 'ok' END AS band,
       CASE WHEN days_left <= 0 THEN 'Overdue' WHEN days_left IS NOT NULL THEN days_left::VARCHAR || ' days left' END AS due_label
FROM b
