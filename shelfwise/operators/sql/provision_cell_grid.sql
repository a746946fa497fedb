-- A 5 x 10 grid of empty cells of capacity 50 in every zone, ids after the largest cell id.
WITH g AS (
  SELECT z.id AS zone_id, r.r AS row_number, c.c AS cell_number
  FROM zones z, range(1, 6) r(r), range(1, 11) c(c))
SELECT (SELECT coalesce(max(id), 0) FROM cells)
         + row_number() OVER (ORDER BY zone_id, row_number, cell_number) AS id,
       zone_id, CAST(row_number AS BIGINT) AS row_number, CAST(cell_number AS BIGINT) AS cell_number,
       CAST(50 AS BIGINT) AS capacity, CAST(0 AS BIGINT) AS current_fill
FROM g
