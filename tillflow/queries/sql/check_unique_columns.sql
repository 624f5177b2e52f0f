SELECT table_name, column_name, duplicate_value, count(*) AS occurrences
FROM (
    SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'customer_unique_id', customer_unique_id FROM shop_customers
    UNION ALL SELECT 'shop_reviews', 'review_id', review_id FROM shop_reviews
    UNION ALL SELECT 'shop_reviews', 'order_id', order_id FROM shop_reviews
    UNION ALL SELECT 'product_categories', 'product_category_name', product_category_name FROM product_categories
    UNION ALL SELECT 'product_categories', 'product_category_name_english', product_category_name_english FROM product_categories
) AS tested (table_name, column_name, duplicate_value)
WHERE duplicate_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
