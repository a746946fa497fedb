-- Per product with a balance: total, count and locations in address order.
WITH located AS (
  SELECT i.product_id, i.cell_id, i.quantity, c.zone_id, c.row_number, c.cell_number,
         z.name || ' (' || CAST(c.row_number AS VARCHAR) || '.' || CAST(c.cell_number AS VARCHAR) || ')' AS loc
  FROM inventory i LEFT JOIN cells c ON i.cell_id = c.id LEFT JOIN zones z ON c.zone_id = z.id),
g AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS locations_count,
         string_agg(loc, ', ' ORDER BY zone_id NULLS FIRST, row_number NULLS FIRST,
                    cell_number NULLS FIRST, cell_id) AS locations
  FROM located GROUP BY product_id)
SELECT g.product_id, p.name AS product_name, p.sku, p.unit, k.name AS category_name,
       g.total_quantity, g.locations_count, g.locations
FROM g LEFT JOIN products p ON g.product_id = p.id LEFT JOIN categories k ON p.category_id = k.id
ORDER BY p.name NULLS FIRST, g.product_id
