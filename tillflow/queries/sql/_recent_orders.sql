recent AS (
    SELECT order_id, customer_id
    FROM shop_orders
    WHERE date_diff('day', CAST(timezone('UTC', order_delivered_customer_date) AS DATE), DATE '2024-06-30') BETWEEN 0 AND 30
)
