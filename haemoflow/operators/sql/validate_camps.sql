-- First failed camp rule per camp.
WITH r AS (SELECT camp_id, CASE
        WHEN name IS NULL OR length(regexp_replace(name, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'name_missing'
        WHEN organizer_type IS NULL OR organizer_type NOT IN ('NGO', 'Hospital', 'Government', 'CSR', 'College') THEN 'organizer_type'
        WHEN location IS NULL OR length(regexp_replace(location, '^[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{FEFF}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')) = 0 THEN 'location_missing'
        WHEN camp_date IS NULL THEN 'camp_date_missing'
        WHEN status IS NULL OR status NOT IN ('Upcoming', 'Ongoing', 'Completed', 'Cancelled') THEN 'status'
        WHEN actual_donors < 0 OR units_collected < 0 THEN 'negative_result'
      END AS reason FROM donation_camp)
SELECT camp_id, reason IS NULL AS valid, reason FROM r
