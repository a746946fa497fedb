-- All categories by name in byte order, then id.
SELECT id, name, description, created_at FROM categories ORDER BY name, id
