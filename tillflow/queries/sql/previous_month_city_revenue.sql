WITH
-- include _paid_orders
SELECT customer_city, CAST(round(sum(paid), 2) AS DOUBLE) AS revenue
FROM paid_orders
WHERE delivered_on BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST
