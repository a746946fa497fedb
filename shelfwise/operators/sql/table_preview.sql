-- The five log rows with the smallest id.
SELECT id, type, product_id, cell_id, to_cell_id, quantity, user_id, created_at
FROM operations ORDER BY id LIMIT 5
