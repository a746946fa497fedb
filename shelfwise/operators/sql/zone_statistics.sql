-- Per zone: cell counts by fill state, total fill and capacity, fill percentage.
WITH s AS (
  SELECT zone_id, count(*) AS total_cells,
         CAST(sum(CASE WHEN current_fill = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_cells,
         CAST(sum(CASE WHEN current_fill > 0 AND current_fill < capacity THEN 1 ELSE 0 END) AS BIGINT)
           AS partially_filled_cells,
         CAST(sum(CASE WHEN current_fill >= capacity THEN 1 ELSE 0 END) AS BIGINT) AS full_cells,
         CAST(sum(current_fill) AS BIGINT) AS total_current_fill,
         CAST(sum(capacity) AS BIGINT) AS total_capacity
  FROM cells GROUP BY zone_id)
SELECT z.id, z.name AS zone_name, z.description,
       coalesce(s.total_cells, 0) AS total_cells, coalesce(s.empty_cells, 0) AS empty_cells,
       coalesce(s.partially_filled_cells, 0) AS partially_filled_cells,
       coalesce(s.full_cells, 0) AS full_cells, s.total_current_fill, s.total_capacity,
       CASE WHEN s.total_capacity > 0
            THEN CAST(floor((s.total_current_fill * 20000 + s.total_capacity) / (2.0 * s.total_capacity))
                      AS DOUBLE) / 100
            ELSE 0.0 END AS fill_percentage
FROM zones z LEFT JOIN s ON s.zone_id = z.id
ORDER BY z.name, z.id
