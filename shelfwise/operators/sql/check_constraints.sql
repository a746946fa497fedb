-- Rows of the seven stock tables breaking a NOT NULL, UNIQUE or CHECK rule; dangling references as warnings.
SELECT 'users' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, id AS row_id, 'not_null:login' AS rule, 'error' AS severity FROM users WHERE login IS NULL
UNION ALL
SELECT 'users' AS table_name, id AS row_id, 'not_null:password_hash' AS rule, 'error' AS severity FROM users WHERE password_hash IS NULL
UNION ALL
SELECT 'users' AS table_name, id AS row_id, 'not_null:role' AS rule, 'error' AS severity FROM users WHERE role IS NULL
UNION ALL
SELECT 'users' AS table_name, id AS row_id, 'not_null:full_name' AS rule, 'error' AS severity FROM users WHERE full_name IS NULL
UNION ALL
SELECT 'zones' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM zones WHERE id IS NULL
UNION ALL
SELECT 'zones' AS table_name, id AS row_id, 'not_null:name' AS rule, 'error' AS severity FROM zones WHERE name IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM cells WHERE id IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:zone_id' AS rule, 'error' AS severity FROM cells WHERE zone_id IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:row_number' AS rule, 'error' AS severity FROM cells WHERE row_number IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:cell_number' AS rule, 'error' AS severity FROM cells WHERE cell_number IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:capacity' AS rule, 'error' AS severity FROM cells WHERE capacity IS NULL
UNION ALL
SELECT 'cells' AS table_name, id AS row_id, 'not_null:current_fill' AS rule, 'error' AS severity FROM cells WHERE current_fill IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM products WHERE id IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:name' AS rule, 'error' AS severity FROM products WHERE name IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:sku' AS rule, 'error' AS severity FROM products WHERE sku IS NULL
UNION ALL
SELECT 'products' AS table_name, id AS row_id, 'not_null:unit' AS rule, 'error' AS severity FROM products WHERE unit IS NULL
UNION ALL
SELECT 'inventory' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM inventory WHERE id IS NULL
UNION ALL
SELECT 'inventory' AS table_name, id AS row_id, 'not_null:cell_id' AS rule, 'error' AS severity FROM inventory WHERE cell_id IS NULL
UNION ALL
SELECT 'inventory' AS table_name, id AS row_id, 'not_null:product_id' AS rule, 'error' AS severity FROM inventory WHERE product_id IS NULL
UNION ALL
SELECT 'inventory' AS table_name, id AS row_id, 'not_null:quantity' AS rule, 'error' AS severity FROM inventory WHERE quantity IS NULL
UNION ALL
SELECT 'categories' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM categories WHERE id IS NULL
UNION ALL
SELECT 'categories' AS table_name, id AS row_id, 'not_null:name' AS rule, 'error' AS severity FROM categories WHERE name IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:id' AS rule, 'error' AS severity FROM operations WHERE id IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:type' AS rule, 'error' AS severity FROM operations WHERE type IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:product_id' AS rule, 'error' AS severity FROM operations WHERE product_id IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:cell_id' AS rule, 'error' AS severity FROM operations WHERE cell_id IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:quantity' AS rule, 'error' AS severity FROM operations WHERE quantity IS NULL
UNION ALL
SELECT 'operations' AS table_name, id AS row_id, 'not_null:user_id' AS rule, 'error' AS severity FROM operations WHERE user_id IS NULL
UNION ALL
SELECT 'users', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM users WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'users', id, 'unique:login', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY login) AS n FROM users WHERE login IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'zones', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM zones WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'cells', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM cells WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'products', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM products WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'products', id, 'unique:sku', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY sku) AS n FROM products WHERE sku IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'inventory', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM inventory WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'inventory', id, 'unique:cell_id,product_id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY cell_id, product_id) AS n FROM inventory WHERE cell_id IS NOT NULL AND product_id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'categories', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM categories WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'categories', id, 'unique:name', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY name) AS n FROM categories WHERE name IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'operations', id, 'unique:id', 'error' FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM operations WHERE id IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'operations', id, 'check:type', 'error' FROM operations WHERE type IS NOT NULL AND type NOT IN ('PUT', 'TAKE', 'MOVE', 'UPDATE', 'REMOVE')
UNION ALL
SELECT 'cells', id, 'orphan:zone_id', 'warning' FROM cells x WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones y WHERE y.id = x.zone_id)
UNION ALL
SELECT 'products', id, 'orphan:category_id', 'warning' FROM products x WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.id = x.category_id)
UNION ALL
SELECT 'inventory', id, 'orphan:cell_id', 'warning' FROM inventory x WHERE cell_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cells y WHERE y.id = x.cell_id)
UNION ALL
SELECT 'inventory', id, 'orphan:product_id', 'warning' FROM inventory x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.id = x.product_id)
UNION ALL
SELECT 'operations', id, 'orphan:product_id', 'warning' FROM operations x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.id = x.product_id)
UNION ALL
SELECT 'operations', id, 'orphan:cell_id', 'warning' FROM operations x WHERE cell_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cells y WHERE y.id = x.cell_id)
UNION ALL
SELECT 'operations', id, 'orphan:to_cell_id', 'warning' FROM operations x WHERE to_cell_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cells y WHERE y.id = x.to_cell_id)
UNION ALL
SELECT 'operations', id, 'orphan:user_id', 'warning' FROM operations x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
