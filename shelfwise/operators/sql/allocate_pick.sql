-- Pick plan per SHIP demand: balances by ascending cell id until the demand is met.
WITH d AS (SELECT DISTINCT seq, product_id, quantity AS q FROM commands
           WHERE kind = 'SHIP' AND quantity > 0 AND product_id IN (SELECT id FROM products)),
b AS (SELECT product_id, cell_id, quantity,
             sum(quantity) OVER (PARTITION BY product_id ORDER BY cell_id, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reach,
             row_number() OVER (PARTITION BY product_id ORDER BY cell_id, id) AS idx
      FROM inventory),
b2 AS (SELECT *, reach - quantity AS before,
              max(reach) OVER (PARTITION BY product_id ORDER BY idx
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
              max(reach) OVER (PARTITION BY product_id) AS best
       FROM b)
SELECT d.seq, d.product_id, b2.cell_id,
       CAST(least(b2.quantity, d.q - b2.before) AS BIGINT) AS quantity_to_take,
       b2.quantity AS initial_quantity
FROM d JOIN b2 ON b2.product_id = d.product_id
WHERE b2.best >= d.q AND (b2.prior_max IS NULL OR b2.prior_max < d.q)
