-- Shared steps: both raw reports to the prepared inventory, as CTEs ending in "metrics"
-- (every derived column) and "prepared" (the published columns).
WITH stacked AS (
    SELECT inv_bu AS raw_bu, item_id AS raw_item, 'NONLOT' AS lot_id, report_date AS report_text,
           '2100-01-01' AS expire_text, price, average_item_daily_use AS use_raw,
           bu_qty_on_hand AS site_raw, bu_qty_on_hand AS lot_raw, doi_target,
           can_transfer_inventory AS send_text, can_receive_inventory AS recv_text, TRUE AS flag_non_lot,
           50.0 AS min_shipment_value, date_lot_added_to_bu_inv AS added_text, supplier_name, bu_region,
           bu_oh_days_supply, default_shipment_days, bu_item_status
    FROM nonlot_report
    UNION ALL
    SELECT business_unit, inv_item_id, lot_id, query_date, expire_date, std_price, avg_daily_use,
           bu_qty_on_hand, lot_qty_on_hand, doi_target,
           can_transfer_inventory, can_receive_inventory, FALSE,
           min_transfer_value, date_lot_added_to_bu_inv, supplier_name, bu_region,
           bu_oh_days_supply, default_shipment_days, bu_item_status
    FROM lot_report
),
typed AS (
    SELECT raw_bu, raw_item,
        CASE WHEN regexp_full_match(trim(raw_bu), '\+?[0-9]+(\.0*)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(raw_bu), '([0-9]+)', 1), '0'), ''), '0')
             ELSE trim(raw_bu) END AS inv_bu,
        CASE WHEN regexp_full_match(trim(raw_item), '\+?[0-9]+(\.0*)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(raw_item), '([0-9]+)', 1), '0'), ''), '0')
             ELSE trim(raw_item) END AS item_id,
        lot_id,
        regexp_extract(trim(report_text), '^(\S+)(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\s*[AaPp][Mm])?)?$', 1) AS rd,
        regexp_extract(trim(expire_text), '^(\S+)(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\s*[AaPp][Mm])?)?$', 1) AS ed,
        regexp_extract(trim(added_text), '^(\S+)(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\s*[AaPp][Mm])?)?$', 1) AS ad,
        CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
        CASE WHEN isnan(use_raw) OR isinf(use_raw) THEN NULL ELSE use_raw END AS use_raw,
        CASE WHEN isnan(lot_raw) OR isinf(lot_raw) THEN NULL ELSE lot_raw END AS lot_raw,
        CASE WHEN isnan(site_raw) OR isinf(site_raw) THEN NULL ELSE site_raw END AS site_raw,
        CASE WHEN isnan(doi_target) OR isinf(doi_target) THEN NULL ELSE doi_target END AS doi_target,
        CASE WHEN send_text IN ('Yes', 'Y') THEN 1 ELSE 0 END AS can_transfer_inventory,
        CASE WHEN recv_text IN ('Yes', 'Y') THEN 1 ELSE 0 END AS can_receive_inventory,
        flag_non_lot, supplier_name, bu_region, bu_item_status,
        CASE WHEN isnan(bu_oh_days_supply) OR isinf(bu_oh_days_supply) THEN NULL ELSE bu_oh_days_supply END AS bu_oh_days_supply,
        CASE WHEN isnan(default_shipment_days) OR isinf(default_shipment_days) THEN NULL ELSE default_shipment_days END AS default_shipment_days
    FROM stacked
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(rd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(rd, '%m/%d/%Y')::DATE
             WHEN regexp_full_match(rd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime(split_part(rd, '/', 1) || '/' || split_part(rd, '/', 2) || '/20' || split_part(rd, '/', 3), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(rd, '%Y-%m-%d')::DATE
        END AS report_date,
        CASE WHEN regexp_full_match(ed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(ed, '%m/%d/%Y')::DATE
             WHEN regexp_full_match(ed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime(split_part(ed, '/', 1) || '/' || split_part(ed, '/', 2) || '/20' || split_part(ed, '/', 3), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(ed, '%Y-%m-%d')::DATE
        END AS expire_parsed,
        CASE WHEN regexp_full_match(ad, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(ad, '%m/%d/%Y')::DATE
             WHEN regexp_full_match(ad, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime(split_part(ad, '/', 1) || '/' || split_part(ad, '/', 2) || '/20' || split_part(ad, '/', 3), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(ad, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(ad, '%Y-%m-%d')::DATE
        END AS date_lot_added_to_bu_inv
    FROM typed
),
filled AS (
    SELECT inv_bu, item_id, coalesce(lot_id, 'NULL_LOT') AS lot_id, report_date,
           coalesce(expire_parsed, DATE '2199-12-01') AS expire_date, flag_non_lot,
           coalesce(lot_raw, 0.0) AS lot_raw, coalesce(site_raw, 0.0) AS reported_site_qty, coalesce(price, 0.0) AS price,
           coalesce(use_raw, 0.0) AS average_item_daily_use, doi_target, can_transfer_inventory, can_receive_inventory,
           supplier_name, bu_region, bu_item_status, bu_oh_days_supply, default_shipment_days
    FROM dated
),
tradable AS (
    SELECT * FROM filled WHERE price > 0 AND can_receive_inventory = 1
),
site_counts AS (
    SELECT item_id, CAST(count(DISTINCT inv_bu) AS INTEGER) AS how_many_bu FROM tradable GROUP BY item_id
),
multi AS (
    SELECT t.*, m.how_many_bu FROM tradable t JOIN site_counts m USING (item_id) WHERE m.how_many_bu >= 2
),
zeroed AS (
    SELECT *, CASE WHEN report_date IS NOT NULL AND expire_date < report_date THEN 0.0 ELSE lot_raw END AS lot_qty_on_hand,
           CAST(greatest(coalesce(date_diff('day', report_date, expire_date), 0), 0) AS INTEGER) AS days_to_expire
    FROM multi
),
running AS (
    SELECT *,
        sum(lot_qty_on_hand) OVER (PARTITION BY item_id, inv_bu) AS bu_qty_on_hand,
        sum(lot_qty_on_hand) OVER (PARTITION BY item_id, inv_bu ORDER BY expire_date, lot_id, lot_qty_on_hand,
                                   average_item_daily_use, price, doi_target NULLS FIRST, report_date NULLS FIRST,
                                   supplier_name NULLS FIRST, bu_region NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_item_qty,
        row_number() OVER (PARTITION BY item_id, inv_bu ORDER BY expire_date, lot_id, lot_qty_on_hand,
                           average_item_daily_use, price, doi_target NULLS FIRST, report_date NULLS FIRST,
                                   supplier_name NULLS FIRST, bu_region NULLS FIRST) AS fefo_pos
    FROM zeroed
),
unused AS (
    SELECT *, CASE WHEN flag_non_lot THEN 0.0
                   ELSE greatest(cumulative_item_qty - average_item_daily_use * days_to_expire, 0.0) END AS unused
    FROM running
),
metrics AS (
    SELECT *,
        CASE WHEN lot_id = 'NONLOT' THEN 0.0
             WHEN days_to_expire = 0 THEN lot_qty_on_hand
             ELSE greatest(unused - coalesce(lag(unused) OVER (PARTITION BY item_id, inv_bu ORDER BY fefo_pos), 0.0), 0.0)
        END AS items_to_expire,
        bu_qty_on_hand - doi_target * average_item_daily_use AS bu_doi_balance,
        CASE WHEN doi_target * average_item_daily_use IS NULL THEN NULL
             WHEN bu_qty_on_hand = 0 THEN 0.0
             ELSE (bu_qty_on_hand - doi_target * average_item_daily_use) * lot_qty_on_hand / bu_qty_on_hand
        END AS share_balance,
        report_date IS NOT NULL AND expire_date < report_date AS expired,
        CASE WHEN average_item_daily_use = 0 THEN 0.0 ELSE bu_qty_on_hand / average_item_daily_use END AS days_of_inventory
    FROM unused
),
prepared AS (
    SELECT inv_bu, item_id, lot_id, report_date, expire_date, flag_non_lot, lot_qty_on_hand, bu_qty_on_hand,
        price, average_item_daily_use, doi_target, days_to_expire, items_to_expire, bu_doi_balance,
        bu_oh_days_supply, default_shipment_days, bu_item_status,
        CASE WHEN average_item_daily_use = 0 AND lot_qty_on_hand > 0 THEN lot_qty_on_hand ELSE share_balance END AS doi_balance
    FROM metrics
)
