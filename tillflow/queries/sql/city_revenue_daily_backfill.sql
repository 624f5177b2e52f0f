WITH
-- include _paid_orders
SELECT delivered_on + CAST(later AS INTEGER) AS run_date, customer_city, count(*) AS orders,
    CAST(round(sum(paid), 2) AS DOUBLE) AS revenue
FROM (SELECT *, unnest(range(31)) AS later FROM paid_orders)
WHERE run_date <= DATE '2024-06-30'
GROUP BY ALL
