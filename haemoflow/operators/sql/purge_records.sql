-- Donors and hospitals that nothing refers to are deleted; camps of deleted hospitals lose their link.
WITH d AS (SELECT donor_id FROM donor WHERE donor_id NOT IN (SELECT donor_id FROM donation) AND donor_id NOT IN (SELECT donor_id FROM appointment)),
h AS (SELECT hospital_id FROM hospital WHERE hospital_id NOT IN (SELECT hospital_id FROM blood_request) AND hospital_id NOT IN (SELECT hospital_id FROM invoice))
SELECT 'donor' AS table_name, (SELECT count(*) FROM donor) AS rows_before, (SELECT count(*) FROM d) AS deleted, 0 AS unlinked,
       (SELECT count(*) FROM donor) - (SELECT count(*) FROM d) AS rows_after
UNION ALL SELECT 'hospital', (SELECT count(*) FROM hospital), (SELECT count(*) FROM h), 0, (SELECT count(*) FROM hospital) - (SELECT count(*) FROM h)
UNION ALL SELECT 'donation_camp', (SELECT count(*) FROM donation_camp), 0,
       (SELECT count(*) FROM donation_camp WHERE hospital_id IN (SELECT hospital_id FROM h)), (SELECT count(*) FROM donation_camp)
