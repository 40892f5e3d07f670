-- Lots that expire before their site can use them, with units and value at risk.
-- include: _prepared
SELECT item_id, inv_bu, lot_id, expire_date,
       sum(items_to_expire) AS units_to_expire, sum(items_to_expire * price) AS value_to_expire
FROM prepared
WHERE items_to_expire > 0
GROUP BY item_id, inv_bu, lot_id, expire_date
