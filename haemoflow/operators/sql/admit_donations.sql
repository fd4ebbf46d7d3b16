-- Admission decision for every distinct donation under the sticky eligibility flag.
WITH d AS (SELECT DISTINCT donation_id, donor_id, donation_date FROM donation),
j AS (SELECT d.*, r.donor_id IS NOT NULL AS known, coalesce(r.is_eligible, false) AS flag,
             r.last_donation_date AS last_date
      FROM d LEFT JOIN donor r USING (donor_id)),
q AS (SELECT donor_id, donation_date AS adm_date, donation_id AS adm_id,
             row_number() OVER (PARTITION BY donor_id ORDER BY donation_date, donation_id) AS k
      FROM j WHERE known AND flag AND (last_date IS NULL OR donation_date - last_date > 58)),
x AS (SELECT j.*, q.adm_date, q.adm_id FROM j LEFT JOIN q ON q.donor_id = j.donor_id AND q.k = 1),
r AS (SELECT donation_id, donor_id, CASE
        WHEN NOT known THEN 'unknown_donor'
        WHEN NOT flag THEN 'not_eligible'
        WHEN adm_id IS NOT NULL AND donation_id = adm_id THEN NULL
        WHEN adm_id IS NOT NULL AND (donation_date > adm_date OR (donation_date = adm_date AND donation_id > adm_id)) THEN 'not_eligible'
        ELSE 'cooldown' END AS reason
      FROM x)
SELECT donation_id, donor_id, reason IS NULL AS admitted, reason FROM r
