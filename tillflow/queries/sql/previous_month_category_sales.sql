WITH
-- include _sold_products
SELECT product_category_name_english, unit_sales
FROM (SELECT product_category_name, count(*) AS unit_sales FROM sold GROUP BY ALL)
JOIN product_categories USING (product_category_name)
ORDER BY unit_sales DESC
