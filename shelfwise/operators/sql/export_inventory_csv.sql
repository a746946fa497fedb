-- The lines of the stock CSV as text fields.
SELECT coalesce(p.name, '') AS product_name, coalesce(p.sku, '') AS sku, i.quantity AS total_quantity,
       coalesce(z.name || ' (' || CAST(c.row_number AS VARCHAR) || '.' || CAST(c.cell_number AS VARCHAR) || ')', '')
         AS location,
       coalesce(strftime(i.placed_at, '%Y-%m-%d %H:%M:%S'), '') AS last_updated
FROM inventory i
LEFT JOIN products p ON i.product_id = p.id
LEFT JOIN cells c ON i.cell_id = c.id
LEFT JOIN zones z ON c.zone_id = z.id
