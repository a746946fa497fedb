-- Every cell's fill after all signed changes of the log, and its status.
WITH changes AS (
  SELECT cell_id, CASE WHEN type = 'PUT' THEN quantity WHEN type IN ('TAKE', 'MOVE') THEN -quantity END AS d
  FROM operations WHERE quantity IS NOT NULL
  UNION ALL
  SELECT to_cell_id, quantity FROM operations
  WHERE type = 'MOVE' AND to_cell_id IS NOT NULL AND quantity IS NOT NULL),
per_cell AS (SELECT cell_id, CAST(sum(d) AS BIGINT) AS d FROM changes WHERE d IS NOT NULL GROUP BY cell_id)
SELECT c.id AS cell_id, c.current_fill + coalesce(p.d, 0) AS fill, c.capacity,
       CASE WHEN c.current_fill + coalesce(p.d, 0) = 0 THEN 'empty'
            WHEN c.current_fill + coalesce(p.d, 0) < c.capacity THEN 'partial'
            ELSE 'full' END AS status
FROM cells c LEFT JOIN per_cell p ON p.cell_id = c.id
