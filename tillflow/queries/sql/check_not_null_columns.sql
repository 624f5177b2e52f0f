WITH counts AS (
    SELECT 'shop_customers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_customers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_sellers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_sellers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_products' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_products
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_orders' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_orders
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_items' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_items
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_payments' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_payments
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_reviews' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM shop_reviews
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_categories' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(CAST(COLUMNS(*) AS VARCHAR), ''))] AS "\0" FROM product_categories
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS total_rows, value[1] - value[2] AS null_rows,
    value[2] - value[3] AS empty_rows, null_rows = 0 AS passed
FROM counts
