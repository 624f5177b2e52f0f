WITH
-- include _sold_products
SELECT product_category_name, product_category_name_english, units
FROM (SELECT product_category_name, CAST(sum(units) AS BIGINT) AS units FROM sold GROUP BY ALL)
JOIN product_categories USING (product_category_name)
ORDER BY units DESC
