-- Stock per (zone, category): units, balance rows, distinct products.
SELECT c.zone_id, p.category_id, CAST(sum(i.quantity) AS BIGINT) AS units, count(*) AS balances,
       count(DISTINCT i.product_id) AS products
FROM inventory i LEFT JOIN cells c ON i.cell_id = c.id LEFT JOIN products p ON i.product_id = p.id
GROUP BY c.zone_id, p.category_id
