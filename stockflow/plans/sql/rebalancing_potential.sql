-- Per item: the lesser of shortage and surplus value, and the value expiring unused.
-- include: _prepared
, sites AS (
    SELECT item_id, inv_bu, sum(doi_balance) AS b, sum(items_to_expire) AS e, avg(price) AS p
    FROM prepared GROUP BY item_id, inv_bu
)
SELECT item_id,
       least(coalesce(sum(CASE WHEN b < 0 THEN -b * p END), 0.0), coalesce(sum(CASE WHEN b > 0 THEN b * p END), 0.0)) AS inventory_balance,
       coalesce(sum(e * p), 0.0) AS items_to_expire
FROM sites GROUP BY item_id
