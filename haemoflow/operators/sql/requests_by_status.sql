-- Requests per status value present.
SELECT status, count(*)::BIGINT AS requests FROM blood_request GROUP BY status
