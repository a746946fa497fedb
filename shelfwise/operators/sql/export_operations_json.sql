-- The exported log reads back equal to the log.
SELECT id, type, product_id, cell_id, to_cell_id, quantity, user_id, created_at FROM operations
