-- Donors by month of first donation, and those who gave again more than 58 days later.
WITH f AS (SELECT donor_id, min(donation_date) AS first_on FROM donation GROUP BY donor_id),
d AS (SELECT f.donor_id, f.first_on, bool_or(donation_date - f.first_on > 58) AS back
      FROM donation JOIN f USING (donor_id) GROUP BY ALL)
SELECT date_trunc('month', first_on)::DATE AS cohort_month, count(*) AS donors, count(*) FILTER (back) AS returned,
       count(*) FILTER (back) / count(*) AS return_rate
FROM d GROUP BY ALL
