-- Genuine payments that settled no invoice or paid one again; the HMAC is spelled out with SHA-256.
WITH c AS (SELECT DISTINCT * FROM payment_callback
           WHERE invoice_id IS NOT NULL AND order_ref <> '' AND payment_ref <> '' AND signature <> ''),
keyed AS (SELECT *, list_transform(range(1, 65), lambda i: coalesce(ord(nullif(substr('demo-callback-key', i, 1), '')), 0)) AS k FROM c),
pads AS (SELECT * EXCLUDE k, unhex(array_to_string(list_transform(k, lambda b: format('{:02x}', xor(b, 54))), '')) AS ipad,
                unhex(array_to_string(list_transform(k, lambda b: format('{:02x}', xor(b, 92))), '')) AS opad FROM keyed),
genuine AS (SELECT p.*, i.hospital_id IS NOT NULL AND i.hospital_id = p.hospital_id AS owned, i.amount
            FROM pads p LEFT JOIN invoice i USING (invoice_id)
            WHERE signature = sha256(opad || unhex(sha256(ipad || encode(order_ref || '|' || payment_ref))))),
first AS (SELECT * FROM genuine QUALIFY row_number() OVER (PARTITION BY payment_ref ORDER BY owned DESC, received_at, callback_id) = 1),
settled AS (SELECT invoice_id, payment_ref AS settled_by FROM first WHERE owned
            QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, callback_id) = 1)
SELECT payment_ref, CASE WHEN owned THEN 'already_paid' ELSE 'not_owned' END AS reason, callback_id, hospital_id, invoice_id, amount,
       CASE WHEN owned THEN settled_by END AS settled_by
FROM first LEFT JOIN settled USING (invoice_id) WHERE NOT owned OR settled_by <> payment_ref
