-- Per distinct seq: the first missing reference of a stock command.
WITH c AS (SELECT DISTINCT seq, kind, product_id, cell_id, to_cell_id FROM commands),
r AS (
  SELECT seq,
    CASE WHEN kind <> 'SHIP' AND NOT EXISTS (SELECT 1 FROM cells x WHERE x.id = c.cell_id) THEN 'unknown_cell'
         WHEN kind IN ('MOVE', 'MOVE_CHECKED') AND NOT EXISTS (SELECT 1 FROM cells x WHERE x.id = c.to_cell_id)
           THEN 'unknown_target_cell'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id) THEN 'unknown_product'
    END AS reason
  FROM c)
SELECT seq, reason IS NULL AS valid, reason FROM r
