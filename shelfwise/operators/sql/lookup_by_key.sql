-- Single-record GETs: whether the record exists and its id.
WITH r AS (SELECT request_id, regexp_replace(path, '[?#].*$', '') AS route FROM requests WHERE method = 'GET'),
single AS (
  SELECT request_id, regexp_extract(route, '^/api/(users|zones|cells|products|categories|operations)/([0-9]+)$', 1) AS entity,
         TRY_CAST(regexp_extract(route, '^/api/(users|zones|cells|products|categories|operations)/([0-9]+)$', 2) AS BIGINT) AS k
  FROM r WHERE regexp_matches(route, '^/api/(users|zones|cells|products|categories|operations)/([0-9]+)$')),
ids AS (
  SELECT 'users' AS entity, id FROM users UNION ALL SELECT 'zones', id FROM zones
  UNION ALL SELECT 'cells', id FROM cells UNION ALL SELECT 'products', id FROM products
  UNION ALL SELECT 'categories', id FROM categories UNION ALL SELECT 'operations', id FROM operations),
pair AS (
  SELECT request_id, TRY_CAST(regexp_extract(route, '^/api/inventory/([0-9]+)/([0-9]+)$', 1) AS BIGINT) AS cell_id,
         TRY_CAST(regexp_extract(route, '^/api/inventory/([0-9]+)/([0-9]+)$', 2) AS BIGINT) AS product_id
  FROM r WHERE regexp_matches(route, '^/api/inventory/([0-9]+)/([0-9]+)$'))
SELECT s.request_id, s.entity, min(i.id) IS NOT NULL AS found, min(i.id) AS record_id
FROM single s LEFT JOIN ids i ON i.entity = s.entity AND i.id = s.k GROUP BY s.request_id, s.entity
UNION ALL
SELECT p.request_id, 'inventory', min(v.id) IS NOT NULL, min(v.id)
FROM pair p LEFT JOIN inventory v ON v.cell_id = p.cell_id AND v.product_id = p.product_id
GROUP BY p.request_id
