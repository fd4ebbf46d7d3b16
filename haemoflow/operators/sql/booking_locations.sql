-- Places a donor can book: the main site, distinct hospital names, active camps by date.
WITH h AS (SELECT name, hospital_id,
                  row_number() OVER (PARTITION BY name ORDER BY strip_accents(lower(name)), hospital_id) AS k
           FROM hospital),
rows AS (
  SELECT 0 AS section, NULL::VARCHAR AS k1, 0::BIGINT AS k2, NULL::DATE AS k3, 'Central Blood Centre, Ward 3' AS location
  UNION ALL
  SELECT 1, strip_accents(lower(name)), hospital_id, NULL, name FROM h
  WHERE k = 1 AND name <> 'Central Blood Centre, Ward 3'
  UNION ALL
  SELECT 2, NULL, camp_id, camp_date,
         'Camp: ' || name || ' (' || location || ') - ' || strftime(camp_date, '%d/%m/%Y')
  FROM donation_camp WHERE status IN ('Upcoming', 'Ongoing'))
SELECT (row_number() OVER (ORDER BY section, k1 NULLS FIRST, k3 NULLS FIRST, k2))::BIGINT AS position, location
FROM rows
