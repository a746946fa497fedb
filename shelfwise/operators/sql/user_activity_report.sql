-- Per acting user: movements by type and units.
WITH a AS (
  SELECT user_id,
         CAST(sum(CASE WHEN type = 'PUT' THEN 1 ELSE 0 END) AS BIGINT) AS puts,
         CAST(sum(CASE WHEN type = 'TAKE' THEN 1 ELSE 0 END) AS BIGINT) AS takes,
         CAST(sum(CASE WHEN type = 'MOVE' THEN 1 ELSE 0 END) AS BIGINT) AS moves,
         CAST(sum(CASE WHEN type = 'UPDATE' THEN 1 ELSE 0 END) AS BIGINT) AS updates,
         CAST(sum(CASE WHEN type = 'REMOVE' THEN 1 ELSE 0 END) AS BIGINT) AS removes,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM operations GROUP BY user_id)
SELECT a.user_id, u.full_name AS user_name, u.role, a.puts, a.takes, a.moves, a.updates, a.removes, a.units
FROM a LEFT JOIN users u ON a.user_id = u.id
