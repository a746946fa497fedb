-- Products by units issued, classed at 80% and 95% of all units.
WITH u AS (SELECT product_id, sum(quantity) AS units FROM operations WHERE type = 'TAKE' GROUP BY 1 HAVING sum(quantity) > 0),
r AS (SELECT *, row_number() OVER o AS place, sum(units) OVER o - units AS before, sum(units) OVER () AS total
      FROM u WINDOW o AS (ORDER BY units DESC, product_id))
SELECT product_id, name AS product_name, CAST(units AS BIGINT) AS units_issued, place AS issue_rank,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r LEFT JOIN products ON products.id = product_id
