order_points AS (
    SELECT order_id, customer_id, timezone('UTC', order_delivered_customer_date) AS delivered_at,
        CAST(sum(round_even(payment_value / 10, 0)) AS BIGINT) AS points
    FROM shop_orders JOIN shop_payments USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE payment_value IS NOT NULL
    GROUP BY ALL
), awards AS (
    SELECT *, date_trunc('day', delivered_at) + INTERVAL 10 DAY
        + CASE WHEN CAST(delivered_at AS TIME) <= TIME '12:00:00' THEN INTERVAL 12 HOUR ELSE INTERVAL 36 HOUR END AS award_time
    FROM order_points
)
