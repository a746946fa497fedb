-- Cells with current_fill refreshed to the sum of their balances.
WITH f AS (SELECT cell_id, CAST(sum(quantity) AS BIGINT) AS s FROM inventory GROUP BY cell_id)
SELECT c.id, c.zone_id, c.row_number, c.cell_number, c.capacity, coalesce(f.s, 0) AS current_fill
FROM cells c LEFT JOIN f ON f.cell_id = c.id
