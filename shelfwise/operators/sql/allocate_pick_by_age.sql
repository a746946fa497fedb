-- Pick plan per SHIP demand: oldest balances first, undated ones last, until the demand is met.
WITH d AS (SELECT DISTINCT seq, product_id, quantity AS q FROM commands
           WHERE kind = 'SHIP' AND quantity > 0 AND product_id IN (SELECT id FROM products)),
b AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY placed_at NULLS LAST, cell_id, id) AS idx
      FROM inventory),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY idx) AS reach FROM b),
m AS (SELECT *, max(reach) OVER (PARTITION BY product_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             max(reach) OVER (PARTITION BY product_id) AS best FROM r)
SELECT seq, d.product_id, cell_id, placed_at, CAST(least(quantity, q - reach + quantity) AS BIGINT) AS quantity_to_take,
       quantity AS initial_quantity
FROM d JOIN m ON m.product_id = d.product_id WHERE best >= q AND (prior IS NULL OR prior < q)
