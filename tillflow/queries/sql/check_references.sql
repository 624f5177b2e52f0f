SELECT table_name, column_name, missing_value, count(*) AS child_rows
FROM (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'shop_items', 'order_id', order_id FROM shop_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_payments', 'order_id', order_id FROM shop_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_reviews', 'order_id', order_id FROM shop_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_items', 'product_id', product_id FROM shop_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'shop_items', 'seller_id', seller_id FROM shop_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL SELECT 'shop_products', 'product_category_name', product_category_name
        FROM shop_products ANTI JOIN product_categories USING (product_category_name)
) AS dangling (table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
