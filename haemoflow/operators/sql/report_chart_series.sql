-- The report page's chart series as label and value arrays.
WITH g AS (SELECT i::BIGINT AS blood_group_id, ['A+','A-','B+','B-','AB+','AB-','O+','O-'][i] AS group_name FROM range(1, 9) t(i)),
d AS (SELECT DISTINCT * FROM donation),
stock AS (SELECT g.blood_group_id AS ord, g.group_name AS label, coalesce(sum(i.units_available), 0) AS val
          FROM g LEFT JOIN blood_inventory i USING (blood_group_id) GROUP BY 1, 2),
dg AS (SELECT g.blood_group_id AS ord, g.group_name AS label,
              coalesce(sum(d.units_donated) FILTER (WHERE d.status = 'Approved'), 0) AS val
       FROM g LEFT JOIN d USING (blood_group_id) GROUP BY 1, 2),
rs AS (SELECT dense_rank() OVER (ORDER BY status ASC NULLS FIRST) AS ord, coalesce(status, 'NULL') AS label,
              count(*) AS val FROM blood_request GROUP BY status),
mt AS (SELECT date_trunc('month', donation_date) AS ord, strftime(date_trunc('month', donation_date), '%b %Y') AS label,
              sum(units_donated) AS val
       FROM d WHERE status = 'Approved' AND donation_date >= DATE '2026-12-01' - INTERVAL 6 MONTH GROUP BY 1, 2)
SELECT 'stock_units' AS series, list(label ORDER BY ord) AS labels, list(CAST(val AS DECIMAL(18,2)) ORDER BY ord) AS vals FROM stock
UNION ALL
SELECT 'donations_by_group', list(label ORDER BY ord), list(CAST(val AS DECIMAL(18,2)) ORDER BY ord) FROM dg
UNION ALL
SELECT 'requests_by_status', list(label ORDER BY ord), list(CAST(val AS DECIMAL(18,2)) ORDER BY ord) FROM rs
UNION ALL
SELECT 'monthly_trend', list(label ORDER BY ord), list(CAST(val AS DECIMAL(18,2)) ORDER BY ord) FROM mt
