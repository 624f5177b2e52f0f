WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS days,
        CAST(timezone('UTC', order_delivered_customer_date) AS DATE)
            > CAST(timezone('UTC', order_estimated_delivery_date) AS DATE) AS late
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_items USING (order_id) JOIN shop_sellers USING (seller_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT seller_state, customer_state, count(*) AS orders, avg(days) AS mean_days,
    list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days, count(*) FILTER (late) AS late_orders
FROM trips
GROUP BY seller_state, customer_state
