-- First failed request rule per request.
WITH r AS (SELECT request_id, CASE
        WHEN hospital_id IS NULL OR hospital_id < 1 THEN 'hospital_id'
        WHEN blood_group_id IS NULL OR blood_group_id NOT BETWEEN 1 AND 8 THEN 'blood_group'
        WHEN units_required IS NULL OR units_required < 0.5 THEN 'units'
        WHEN urgency IS NULL OR urgency NOT IN ('Normal', 'Urgent', 'Critical') THEN 'urgency'
        WHEN required_by_date IS NOT NULL AND required_by_date <= request_date THEN 'due_date'
      END AS reason FROM blood_request)
SELECT request_id, reason IS NULL AS valid, reason FROM r
