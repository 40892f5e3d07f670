-- Report, expiry and arrival dates parsed from month-first text; anything else is null. Ids as reported.
-- include: _prepared
SELECT raw_bu AS inv_bu, raw_item AS item_id, lot_id, report_date, expire_parsed AS expire_date, date_lot_added_to_bu_inv FROM dated
