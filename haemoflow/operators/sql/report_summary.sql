-- Report page summary row.
WITH d AS (SELECT DISTINCT * FROM donation)
SELECT (SELECT count(*) FROM d WHERE status = 'Approved')::BIGINT AS approved_donations,
       (SELECT count(*) FROM blood_request)::BIGINT AS total_requests,
       (SELECT CAST(coalesce(sum(units_donated), 0) AS DECIMAL(14,2)) FROM d WHERE status = 'Approved') AS approved_units,
       (SELECT count(*) FROM donor)::BIGINT AS donors
