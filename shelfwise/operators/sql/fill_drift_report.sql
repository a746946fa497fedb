-- Cells whose stored fill differs from the sum of their balances.
WITH f AS (SELECT cell_id, CAST(sum(quantity) AS BIGINT) AS s FROM inventory GROUP BY cell_id)
SELECT c.id, c.zone_id, c.current_fill, coalesce(f.s, 0) AS true_fill,
       c.current_fill - coalesce(f.s, 0) AS drift
FROM cells c LEFT JOIN f ON f.cell_id = c.id
WHERE c.current_fill <> coalesce(f.s, 0)
