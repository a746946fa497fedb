-- Every cell with the name of its zone.
SELECT c.id, c.zone_id, c.row_number, c.cell_number, c.capacity, c.current_fill, z.name AS zone_name
FROM cells c LEFT JOIN zones z ON c.zone_id = z.id
