-- SHIP demands that opening stock cannot cover.
WITH d AS (SELECT DISTINCT seq, product_id, quantity AS q FROM commands
           WHERE kind = 'SHIP' AND quantity > 0 AND product_id IN (SELECT id FROM products)),
b AS (SELECT product_id, quantity,
             sum(quantity) OVER (PARTITION BY product_id ORDER BY cell_id, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reach
      FROM inventory),
t AS (SELECT product_id, sum(quantity) AS s, max(reach) AS best, count(*) AS n FROM b GROUP BY product_id)
SELECT d.seq, d.product_id, d.q AS requested, CAST(coalesce(t.s, 0) AS BIGINT) AS available,
       CASE WHEN t.n IS NULL THEN 'no_stock_row' ELSE 'insufficient_stock' END AS reason
FROM d LEFT JOIN t ON t.product_id = d.product_id
WHERE t.best IS NULL OR t.best < d.q
