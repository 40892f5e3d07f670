-- Tradable rows of items listed at two or more sites.
-- include: _prepared
SELECT inv_bu, item_id, lot_id, how_many_bu FROM multi
