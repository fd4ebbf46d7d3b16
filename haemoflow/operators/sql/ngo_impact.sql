-- Per NGO: camp counts and totals collected over all its camps.
WITH c AS (SELECT ngo_id, count(*) FILTER (WHERE status = 'Upcoming') AS upcoming,
                  count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) AS camps,
                  sum(coalesce(actual_donors, 0)) AS donors, sum(coalesce(units_collected, 0)) AS units
           FROM donation_camp GROUP BY ngo_id)
SELECT n.ngo_id, coalesce(upcoming, 0)::BIGINT AS upcoming, coalesce(completed, 0)::BIGINT AS completed,
       coalesce(camps, 0)::BIGINT AS camps, coalesce(donors, 0)::BIGINT AS donors,
       CAST(coalesce(units, 0) AS DECIMAL(16,2)) AS units
FROM ngo n LEFT JOIN c USING (ngo_id)
