-- Days until each zone is full at the net inflow of the last 30 days of the log.
WITH recent AS (SELECT * FROM operations WHERE created_at > (SELECT max(created_at) FROM operations) - INTERVAL 30 DAY),
flow AS (SELECT cell_id, quantity AS q FROM recent WHERE type = 'PUT'
         UNION ALL SELECT cell_id, -quantity FROM recent WHERE type = 'TAKE' OR (type = 'MOVE' AND to_cell_id IS NOT NULL)
         UNION ALL SELECT to_cell_id, quantity FROM recent WHERE type = 'MOVE' AND to_cell_id IS NOT NULL),
z AS (SELECT id, name, coalesce((SELECT sum(capacity - current_fill) FROM cells WHERE zone_id = zones.id), 0) AS free,
             coalesce((SELECT sum(q) FROM flow JOIN cells ON cells.id = cell_id WHERE zone_id = zones.id), 0) / 30.0 AS inflow
      FROM zones)
SELECT id AS zone_id, name AS zone_name, CAST(free AS BIGINT) AS free_capacity, CAST(inflow AS DOUBLE) AS daily_net_inflow,
       CASE WHEN free <= 0 THEN 0.0::DOUBLE WHEN inflow > 0 THEN free::DOUBLE / inflow::DOUBLE END AS days_until_full
FROM z
