-- Donors whose stored last date or flag disagrees with their recorded donations.
WITH d AS (SELECT DISTINCT donation_id, donor_id, donation_date FROM donation),
a AS (SELECT donor_id, max(donation_date) AS derived_last_date, count(*) AS n FROM d GROUP BY donor_id),
j AS (SELECT r.donor_id, r.last_donation_date AS stored_last_date, a.derived_last_date,
             coalesce(a.n, 0)::BIGINT AS donations,
             coalesce(r.is_eligible, false) AND coalesce(a.n, 0) > 0 AS flag_still_set
      FROM donor r LEFT JOIN a USING (donor_id))
SELECT * FROM j WHERE stored_last_date IS DISTINCT FROM derived_last_date OR flag_still_set
