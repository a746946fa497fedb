-- Balances after every valid PUT: added to the balance, or created with the first receipt's time.
WITH c AS (SELECT DISTINCT seq, ts, cell_id, product_id, quantity FROM commands WHERE kind = 'PUT'),
ok AS (SELECT * FROM c WHERE quantity > 0 AND cell_id IN (SELECT id FROM cells)
                         AND product_id IN (SELECT id FROM products)),
a AS (SELECT cell_id, product_id, CAST(sum(quantity) AS BIGINT) AS added, min(seq) AS s0
      FROM ok GROUP BY cell_id, product_id),
a2 AS (SELECT a.*, ok.ts AS first_ts FROM a JOIN ok ON ok.seq = a.s0),
p AS (SELECT coalesce(i.cell_id, a2.cell_id) AS cell_id, coalesce(i.product_id, a2.product_id) AS product_id,
             CAST(coalesce(i.quantity, 0) + coalesce(a2.added, 0) AS BIGINT) AS quantity,
             CASE WHEN i.id IS NOT NULL THEN i.placed_at ELSE a2.first_ts END AS placed_at
      FROM inventory i FULL OUTER JOIN a2 ON i.cell_id = a2.cell_id AND i.product_id = a2.product_id)
SELECT cell_id, product_id, quantity, placed_at FROM p
