-- One row per receiving site and item: sums, means and rounded balances, for sites whose item status is Active.
-- include: _prepared
, receivers AS (
    SELECT item_id, inv_bu, coalesce(sum(items_to_expire), 0.0) AS items_to_expire,
           (CASE WHEN avg(bu_doi_balance) * 100.0 >= 0 THEN floor(avg(bu_doi_balance) * 100.0 + 0.5 + 1e-9) ELSE ceil(avg(bu_doi_balance) * 100.0 - 0.5 - 1e-9) END / 100.0) AS bu_doi_balance,
           (CASE WHEN avg(average_item_daily_use) * 10000000.0 >= 0 THEN floor(avg(average_item_daily_use) * 10000000.0 + 0.5 + 1e-9) ELSE ceil(avg(average_item_daily_use) * 10000000.0 - 0.5 - 1e-9) END / 10000000.0) AS average_item_daily_use,
           avg(price) AS price, avg(doi_target) AS doi_target, avg(bu_qty_on_hand) AS bu_qty_on_hand,
           avg(bu_oh_days_supply) AS bu_oh_days_supply, avg(default_shipment_days) AS default_shipment_days
    FROM prepared
    GROUP BY item_id, inv_bu
    HAVING count(bu_item_status) > 0 AND bool_and(bu_item_status = 'Active')
)
SELECT * FROM receivers
