WITH
-- include _paid_orders
SELECT CASE grouping(delivery_month, customer_state, customer_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'total' END AS level,
    delivery_month, customer_state, customer_city, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(round(sum(paid), 2) AS DOUBLE) AS revenue
FROM (SELECT *, CAST(date_trunc('month', delivered_on) AS DATE) AS delivery_month FROM paid_orders)
GROUP BY ROLLUP (delivery_month, customer_state, customer_city)
HAVING count(*) > 0
