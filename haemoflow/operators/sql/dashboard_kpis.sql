-- Dashboard headline numbers in one row.
SELECT (SELECT count(*) FROM donor)::BIGINT AS donors,
       (SELECT count(*) FROM blood_request WHERE status = 'Pending')::BIGINT AS pending_requests,
       (SELECT count(*) FROM hospital)::BIGINT AS hospitals,
       (SELECT count(*) FROM donation_camp WHERE status IN ('Upcoming', 'Ongoing'))::BIGINT AS active_camps,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM invoice WHERE status = 'Paid') AS revenue,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM invoice WHERE status = 'Pending') AS outstanding
