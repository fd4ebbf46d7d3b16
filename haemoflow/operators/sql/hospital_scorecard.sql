-- Every hospital's request totals, fulfilment rate and band.
WITH c AS (SELECT hospital_id, count(*) AS total, count(*) FILTER (WHERE status = 'Fulfilled') AS fulfilled
           FROM blood_request GROUP BY hospital_id),
j AS (SELECT h.hospital_id, h.name, coalesce(c.total, 0)::BIGINT AS total_requests,
             coalesce(c.fulfilled, 0)::BIGINT AS fulfilled
      FROM hospital h LEFT JOIN c USING (hospital_id)),
r AS (SELECT *, CASE WHEN total_requests > 0
                     THEN floor(fulfilled::DOUBLE / total_requests::DOUBLE * 100.0 + 0.5)::INT ELSE 0 END AS rate
      FROM j)
SELECT hospital_id, name, total_requests, fulfilled, rate,
       CASE WHEN total_requests = 0 THEN NULL WHEN rate >= 70 THEN 'high' WHEN rate >= 40 THEN 'medium' ELSE 'low' END AS band
FROM r
