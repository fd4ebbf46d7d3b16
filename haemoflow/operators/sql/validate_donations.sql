-- First failed donation rule per distinct donation.
WITH r AS (SELECT DISTINCT donation_id, CASE
        WHEN donor_id IS NULL OR donor_id < 1 THEN 'donor_id'
        WHEN units_donated IS NULL OR units_donated < 0.1 OR units_donated > 2.0 THEN 'units'
      END AS reason FROM donation)
SELECT donation_id, reason IS NULL AS valid, reason FROM r
