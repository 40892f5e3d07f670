-- Whole days from the report date to each lot's expiry, never negative.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, report_date, expire_date, days_to_expire FROM metrics
