-- Opening balances plus the first valid receipt of every pair not yet stocked.
WITH c AS (SELECT DISTINCT seq, cell_id, product_id, quantity, ts FROM commands
           WHERE kind = 'PUT' AND cell_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0),
w AS (SELECT cell_id, product_id, quantity, ts AS placed_at,
             row_number() OVER (PARTITION BY cell_id, product_id ORDER BY seq) AS rn FROM c)
SELECT cell_id, product_id, quantity, placed_at FROM inventory
UNION ALL
SELECT w.cell_id, w.product_id, w.quantity, w.placed_at FROM w
WHERE w.rn = 1 AND NOT EXISTS (SELECT 1 FROM inventory i
                               WHERE i.cell_id = w.cell_id AND i.product_id = w.product_id)
