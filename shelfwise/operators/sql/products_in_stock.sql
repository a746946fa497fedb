-- Products whose balances sum above zero.
WITH t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
           FROM inventory GROUP BY product_id HAVING sum(quantity) > 0)
SELECT p.id, p.name, p.sku, p.unit, k.name AS category_name, t.total_quantity
FROM products p JOIN t ON t.product_id = p.id LEFT JOIN categories k ON p.category_id = k.id
ORDER BY p.name, p.id
