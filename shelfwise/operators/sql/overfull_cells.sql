-- Cells whose summed balances exceed capacity.
WITH f AS (SELECT cell_id, CAST(sum(quantity) AS BIGINT) AS s FROM inventory GROUP BY cell_id)
SELECT c.id, z.name AS zone_name, c.capacity, c.current_fill, coalesce(f.s, 0) AS true_fill,
       coalesce(f.s, 0) - c.capacity AS excess
FROM cells c LEFT JOIN f ON f.cell_id = c.id LEFT JOIN zones z ON c.zone_id = z.id
WHERE coalesce(f.s, 0) > c.capacity
