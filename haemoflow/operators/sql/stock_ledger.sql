-- Each batch's balance before and after every fulfilment debit.
WITH d AS (SELECT f.fulfillment_id, f.inventory_id, f.fulfilled_at, f.units_provided, b.units_available
           FROM request_fulfillment f JOIN blood_inventory b USING (inventory_id)),
w AS (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY fulfilled_at ASC NULLS FIRST, fulfillment_id) AS seq,
             coalesce(sum(units_provided) OVER (PARTITION BY inventory_id ORDER BY fulfilled_at ASC NULLS FIRST, fulfillment_id
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS later
      FROM d)
SELECT fulfillment_id, inventory_id, seq::INT AS seq, fulfilled_at, units_provided,
       CAST(units_available + later + units_provided AS DECIMAL(18,2)) AS balance_before,
       CAST(units_available + later AS DECIMAL(18,2)) AS balance_after
FROM w
