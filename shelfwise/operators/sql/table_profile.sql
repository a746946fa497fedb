-- Row counts of the seven stock tables, all present.
SELECT table_name, row_count, CASE WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status FROM (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count
  UNION ALL SELECT 'zones', (SELECT count(*) FROM zones)
  UNION ALL SELECT 'cells', (SELECT count(*) FROM cells)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products)
  UNION ALL SELECT 'categories', (SELECT count(*) FROM categories)
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory)
  UNION ALL SELECT 'operations', (SELECT count(*) FROM operations))
