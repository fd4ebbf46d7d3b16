-- Each donation paired with the same donor's Collected donations on its date.
WITH d AS (SELECT DISTINCT donation_id, donor_id, donation_date, status FROM donation
           WHERE donor_id IN (SELECT donor_id FROM donor))
SELECT a.donation_id, b.donation_id AS match_id, a.donor_id, a.donation_date
FROM d a JOIN d b ON a.donor_id = b.donor_id AND a.donation_date = b.donation_date AND b.status = 'Collected'
