-- Per pending request, the earliest-expiring unexpired batch of its group covering it.
WITH p AS (SELECT request_id, blood_group_id, units_required FROM blood_request WHERE status = 'Pending'),
c AS (SELECT p.request_id, b.inventory_id, b.expiry_date, b.units_available,
             row_number() OVER (PARTITION BY p.request_id ORDER BY b.expiry_date, b.inventory_id) AS k
      FROM p JOIN blood_inventory b ON b.blood_group_id = p.blood_group_id
       AND b.units_available >= p.units_required AND b.expiry_date > DATE '2026-12-01')
SELECT p.request_id, c.inventory_id, c.expiry_date, c.units_available
FROM p LEFT JOIN c ON c.request_id = p.request_id AND c.k = 1
