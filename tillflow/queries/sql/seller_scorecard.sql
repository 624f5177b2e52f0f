WITH sold AS (
    SELECT * FROM shop_items JOIN shop_orders USING (order_id)
), volume AS (
    SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS orders,
        CAST(round(sum(CAST(price::VARCHAR AS DECIMAL(38, 10))), 2) AS DOUBLE) AS sales_value,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units
    FROM sold GROUP BY ALL
), scores AS (
    SELECT seller_id, count(review_score) AS reviews, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN shop_reviews USING (order_id) GROUP BY ALL
)
SELECT seller_id, seller_state, coalesce(units, 0) AS units, coalesce(orders, 0) AS orders, sales_value,
    coalesce(late_units, 0) AS late_units, coalesce(reviews, 0) AS reviews, mean_score
FROM shop_sellers LEFT JOIN volume USING (seller_id) LEFT JOIN scores USING (seller_id)
