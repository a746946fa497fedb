-- Per day and type: rows, units, distinct products.
SELECT CAST(created_at AS DATE) AS day, type, count(*) AS movements,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products
FROM operations WHERE created_at IS NOT NULL GROUP BY 1, 2
