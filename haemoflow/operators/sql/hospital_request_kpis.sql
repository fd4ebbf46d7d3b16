-- Hospital portal header counts per hospital.
SELECT hospital_id,
       count(*) FILTER (WHERE status = 'Pending')::BIGINT AS pending,
       count(*) FILTER (WHERE status = 'Fulfilled')::BIGINT AS fulfilled,
       count(*) FILTER (WHERE status = 'Pending' AND urgency = 'Critical')::BIGINT AS critical_pending,
       count(*)::BIGINT AS total
FROM blood_request GROUP BY hospital_id
