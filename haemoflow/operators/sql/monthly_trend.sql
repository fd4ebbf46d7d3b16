-- Approved donations per calendar month from six months before the reporting date.
WITH d AS (SELECT DISTINCT * FROM donation),
m AS (SELECT date_trunc('month', donation_date) AS month, count(*) AS donations, sum(units_donated) AS units
      FROM d WHERE status = 'Approved' AND donation_date >= DATE '2026-12-01' - INTERVAL 6 MONTH
      GROUP BY 1)
SELECT strftime(month, '%b %Y') AS month_label, (row_number() OVER (ORDER BY month))::INT AS position,
       donations::BIGINT AS donations, CAST(units AS DECIMAL(14,2)) AS units
FROM m
