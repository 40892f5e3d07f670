-- Expiring units and value rolled up by supplier and region.
-- include: _prepared
SELECT supplier_name, lower(trim(bu_region)) AS region, sum(items_to_expire) AS units,
       sum(items_to_expire * price) AS value, count(DISTINCT (item_id, inv_bu, lot_id)) AS lots
FROM metrics WHERE items_to_expire > 0 GROUP BY supplier_name, lower(trim(bu_region))
