-- Every product with its category name.
SELECT p.id, p.name, p.sku, p.category_id, p.unit, k.name AS category_name
FROM products p LEFT JOIN categories k ON p.category_id = k.id
