-- 'name (sku)' per product.
SELECT id, name || ' (' || sku || ')' AS label FROM products
