-- Rows whose non-NULL reference matches no parent key.
SELECT DISTINCT 'donor' AS child_table, 'user_id' AS child_column, donor_id AS child_key, user_id AS ref_value
FROM donor WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'hospital' AS child_table, 'user_id' AS child_column, hospital_id AS child_key, user_id AS ref_value
FROM hospital WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'ngo' AS child_table, 'user_id' AS child_column, ngo_id AS child_key, user_id AS ref_value
FROM ngo WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'donation' AS child_table, 'phlebotomist_id' AS child_column, donation_id AS child_key, phlebotomist_id AS ref_value
FROM donation WHERE phlebotomist_id IS NOT NULL AND phlebotomist_id NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'request_fulfillment' AS child_table, 'fulfilled_by' AS child_column, fulfillment_id AS child_key, fulfilled_by AS ref_value
FROM request_fulfillment WHERE fulfilled_by IS NOT NULL AND fulfilled_by NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'donation_camp' AS child_table, 'created_by' AS child_column, camp_id AS child_key, created_by AS ref_value
FROM donation_camp WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'audit_log' AS child_table, 'user_id' AS child_column, log_id AS child_key, user_id AS ref_value
FROM audit_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account)
UNION ALL
SELECT DISTINCT 'donation' AS child_table, 'donor_id' AS child_column, donation_id AS child_key, donor_id AS ref_value
FROM donation WHERE donor_id IS NOT NULL AND donor_id NOT IN (SELECT donor_id FROM donor)
UNION ALL
SELECT DISTINCT 'appointment' AS child_table, 'donor_id' AS child_column, appointment_id AS child_key, donor_id AS ref_value
FROM appointment WHERE donor_id IS NOT NULL AND donor_id NOT IN (SELECT donor_id FROM donor)
UNION ALL
SELECT DISTINCT 'blood_request' AS child_table, 'hospital_id' AS child_column, request_id AS child_key, hospital_id AS ref_value
FROM blood_request WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospital)
UNION ALL
SELECT DISTINCT 'invoice' AS child_table, 'hospital_id' AS child_column, invoice_id AS child_key, hospital_id AS ref_value
FROM invoice WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospital)
UNION ALL
SELECT DISTINCT 'donation_camp' AS child_table, 'hospital_id' AS child_column, camp_id AS child_key, hospital_id AS ref_value
FROM donation_camp WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospital)
UNION ALL
SELECT DISTINCT 'donation_camp' AS child_table, 'ngo_id' AS child_column, camp_id AS child_key, ngo_id AS ref_value
FROM donation_camp WHERE ngo_id IS NOT NULL AND ngo_id NOT IN (SELECT ngo_id FROM ngo)
UNION ALL
SELECT DISTINCT 'request_fulfillment' AS child_table, 'request_id' AS child_column, fulfillment_id AS child_key, request_id AS ref_value
FROM request_fulfillment WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM blood_request)
UNION ALL
SELECT DISTINCT 'request_fulfillment' AS child_table, 'inventory_id' AS child_column, fulfillment_id AS child_key, inventory_id AS ref_value
FROM request_fulfillment WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM blood_inventory)
UNION ALL
SELECT DISTINCT 'invoice' AS child_table, 'fulfillment_id' AS child_column, invoice_id AS child_key, fulfillment_id AS ref_value
FROM invoice WHERE fulfillment_id IS NOT NULL AND fulfillment_id NOT IN (SELECT fulfillment_id FROM request_fulfillment)
