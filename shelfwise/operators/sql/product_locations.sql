-- Balances of every product that a SHIP command asks for, with cell and zone details.
SELECT i.product_id, c.id AS cell_id, c.zone_id, c.row_number, c.cell_number, c.capacity,
       c.current_fill, i.quantity, z.name AS zone_name
FROM inventory i
LEFT JOIN cells c ON i.cell_id = c.id
LEFT JOIN zones z ON c.zone_id = z.id
WHERE i.product_id IN (SELECT product_id FROM commands WHERE kind = 'SHIP' AND product_id IS NOT NULL)
ORDER BY i.product_id, c.zone_id NULLS FIRST, c.row_number NULLS FIRST, c.cell_number NULLS FIRST,
         c.id NULLS FIRST
