paid_orders AS (
    SELECT order_id, customer_id, customer_city, customer_state,
        CAST(timezone('UTC', order_delivered_customer_date) AS DATE) AS delivered_on,
        sum(CAST(payment_value::VARCHAR AS DECIMAL(38, 10))) AS paid
    FROM shop_orders JOIN shop_payments USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE order_delivered_customer_date IS NOT NULL
    GROUP BY ALL
)
