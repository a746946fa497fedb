-- Every category with its number of products.
SELECT k.id, k.name, k.description, k.created_at,
       (SELECT count(*) FROM products p WHERE p.category_id = k.id) AS products_count
FROM categories k ORDER BY k.name, k.id
