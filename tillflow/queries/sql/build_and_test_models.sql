WITH
-- include _sold_products
, tested AS (
    SELECT 'previous_month_orders' AS model, order_id AS value FROM recent
    UNION ALL
    SELECT 'previous_month_category_sales', product_category_name_english
    FROM product_categories WHERE product_category_name IN (SELECT product_category_name FROM sold)
    UNION ALL
    SELECT DISTINCT 'previous_month_city_revenue', customer_city
    FROM recent JOIN shop_payments USING (order_id) JOIN shop_customers USING (customer_id)
), counted AS (
    SELECT model, value, count(*) AS n FROM tested GROUP BY ALL
), results AS (
    SELECT model, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS model_rows,
        count(*) FILTER (value IS NOT NULL AND n > 1) AS "unique",
        CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS not_null
    FROM (VALUES
        ('previous_month_orders', 'order_id'),
        ('previous_month_category_sales', 'product_category_name_english'),
        ('previous_month_city_revenue', 'customer_city')
    ) AS models (model, column_name)
    LEFT JOIN counted USING (model)
    GROUP BY ALL
)
SELECT model, test_name, column_name, model_rows, failures, failures = 0 AS passed
FROM results UNPIVOT (failures FOR test_name IN ("unique", not_null))
