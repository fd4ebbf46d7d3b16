-- Fulfilments from the batch that took each rejected donation's units, from the day of donation on.
WITH d AS (SELECT DISTINCT donation_id, donor_id, blood_group_id, donation_date FROM donation WHERE status = 'Rejected'),
b AS (SELECT d.*, (SELECT min(i.inventory_id) FROM blood_inventory i
                   WHERE i.blood_group_id = d.blood_group_id AND i.expiry_date > d.donation_date) AS inventory_id FROM d)
SELECT b.donation_id, b.donor_id, b.donation_date, b.inventory_id, f.fulfillment_id, f.request_id, r.hospital_id, f.fulfilled_at, f.units_provided
FROM b JOIN request_fulfillment f ON f.inventory_id = b.inventory_id
     AND (f.fulfilled_at IS NULL OR f.fulfilled_at >= b.donation_date::TIMESTAMP)
LEFT JOIN blood_request r ON r.request_id = f.request_id
