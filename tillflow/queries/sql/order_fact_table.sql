SELECT order_id, o.customer_id, order_status, customer_city, customer_state,
    CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS purchase_date,
    CAST(CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - purchase_date AS INTEGER) AS delivery_days,
    (SELECT count(*) FROM shop_items i WHERE i.order_id = o.order_id) AS units,
    (SELECT count(*) FROM shop_payments p WHERE p.order_id = o.order_id) AS payments,
    (SELECT CAST(round(sum(CAST(price::VARCHAR AS DECIMAL(38, 10))), 2) AS DOUBLE)
        FROM shop_items i WHERE i.order_id = o.order_id) AS items_value,
    (SELECT CAST(round(sum(CAST(i.freight_value::VARCHAR AS DECIMAL(38, 10))), 2) AS DOUBLE)
        FROM shop_items i WHERE i.order_id = o.order_id) AS freight_value,
    (SELECT CAST(round(sum(CAST(payment_value::VARCHAR AS DECIMAL(38, 10))), 2) AS DOUBLE)
        FROM shop_payments p WHERE p.order_id = o.order_id) AS paid_value,
    (SELECT r.review_score FROM shop_reviews r WHERE r.order_id = o.order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC LIMIT 1) AS review_score
FROM shop_orders o LEFT JOIN shop_customers USING (customer_id)
