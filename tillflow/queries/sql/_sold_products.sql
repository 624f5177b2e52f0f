-- include _recent_orders
, sold AS (
    SELECT product_id, product_category_name, count(*) AS units
    FROM shop_items JOIN recent USING (order_id) JOIN shop_products USING (product_id)
    GROUP BY ALL
)
