-- Compact product list by name.
SELECT p.id, p.name, p.sku, p.unit, k.name AS category_name
FROM products p LEFT JOIN categories k ON p.category_id = k.id
ORDER BY p.name, p.id
