-- Stored fill as a percentage of capacity, rounded half up to two places.
SELECT c.id, c.zone_id, c.row_number, c.cell_number, c.capacity, c.current_fill, z.name AS zone_name,
       CASE WHEN c.capacity > 0
            THEN CAST(floor((c.current_fill * 20000 + c.capacity) / (2.0 * c.capacity)) AS DOUBLE) / 100
            ELSE 0.0 END AS fill_percentage
FROM cells c LEFT JOIN zones z ON c.zone_id = z.id
