-- The four dashboard tiles.
SELECT (SELECT count(*) FROM zones) AS zones, (SELECT count(*) FROM cells) AS cells,
       (SELECT count(*) FROM products) AS products, (SELECT count(*) FROM inventory) AS inventory_rows
