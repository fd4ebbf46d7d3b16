-- Pending demand by city and blood group, and local donors who may give on the reporting date.
WITH h AS (SELECT hospital_id, nullif(lower(trim(city, e' \t\n\r')), '') AS city FROM hospital),
need AS (SELECT h.city, r.blood_group_id, count(*) AS pending_requests, CAST(sum(units_required) AS DECIMAL(18,2)) AS pending_units
         FROM blood_request r JOIN h USING (hospital_id) WHERE r.status = 'Pending' GROUP BY ALL),
ready AS (SELECT lower(trim(split_part(address, ',', -1), e' \t\n\r')) AS city, blood_group_id, count(*) AS n
          FROM donor WHERE is_eligible AND (last_donation_date IS NULL OR DATE '2026-12-01' - last_donation_date > 58) GROUP BY ALL)
SELECT need.*, coalesce(ready.n, 0) AS callable_donors
FROM need LEFT JOIN ready ON need.city = ready.city AND need.blood_group_id = ready.blood_group_id AND need.city <> ''
