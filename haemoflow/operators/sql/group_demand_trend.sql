-- Requests by blood group and month of request, with the share served and the median wait.
WITH served AS (SELECT request_id, min(fulfilled_at) AS first_at FROM request_fulfillment GROUP BY request_id),
r AS (SELECT b.*, s.request_id IS NOT NULL AS served,
             (epoch_us(s.first_at) - epoch_us(b.request_date::TIMESTAMP)) / 3.6e9 AS wait
      FROM blood_request b LEFT JOIN served s USING (request_id))
SELECT blood_group_id, date_trunc('month', request_date)::DATE AS month, count(*) AS requests,
       CAST(sum(units_required) AS DECIMAL(18,2)) AS units_required,
       count(*) FILTER (served) / count(*) AS served_share, median(wait) AS median_wait_hours
FROM r GROUP BY ALL
