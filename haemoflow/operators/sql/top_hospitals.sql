-- The five hospitals with the most requests.
WITH c AS (SELECT hospital_id, count(*) AS t, count(*) FILTER (WHERE status = 'Fulfilled') AS f
           FROM blood_request GROUP BY hospital_id),
j AS (SELECT h.hospital_id, h.name, coalesce(c.t, 0)::BIGINT AS total_requests, coalesce(c.f, 0)::BIGINT AS fulfilled
      FROM hospital h LEFT JOIN c USING (hospital_id)),
r AS (SELECT *, (row_number() OVER (ORDER BY total_requests DESC, hospital_id))::INT AS rank,
             CASE WHEN total_requests > 0 THEN floor(fulfilled::DOUBLE / total_requests::DOUBLE * 100.0 + 0.5)::INT ELSE 0 END AS rate
      FROM j)
SELECT rank, hospital_id, name, total_requests, fulfilled, rate,
       CASE WHEN rate >= 70 THEN 'high' WHEN rate >= 40 THEN 'medium' ELSE 'low' END AS band
FROM r WHERE rank <= 5
