WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM shop_items WHERE product_id IS NOT NULL GROUP BY order_id, product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
        a.baskets AS orders_a, b.baskets AS orders_b
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT *, orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT order_id) FROM lines) / (orders_a * orders_b) AS lift
FROM pairs
