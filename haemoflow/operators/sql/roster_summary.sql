-- Scheduled, not scheduled and total appointments on one day's roster.
SELECT count(*) FILTER (WHERE a.status IS NOT DISTINCT FROM 'Scheduled')::BIGINT AS scheduled,
       count(*) FILTER (WHERE a.status IS DISTINCT FROM 'Scheduled')::BIGINT AS not_scheduled,
       count(*)::BIGINT AS total
FROM appointment a
WHERE a.scheduled_date = DATE '2026-12-01'
  AND strip_accents(lower(a.location)) = strip_accents(lower('Central Blood Centre, Ward 3'))
  AND a.donor_id IN (SELECT donor_id FROM donor)
