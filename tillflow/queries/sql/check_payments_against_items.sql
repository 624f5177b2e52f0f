WITH billed AS (
    SELECT order_id, round(sum(
        CAST(coalesce(price, 0)::VARCHAR AS DECIMAL(36, 10))
        + CAST(coalesce(freight_value, 0)::VARCHAR AS DECIMAL(36, 10))), 2) AS items
    FROM shop_items GROUP BY ALL
), paid AS (
    SELECT order_id, round(sum(CAST(coalesce(payment_value, 0)::VARCHAR AS DECIMAL(38, 10))), 2) AS paid
    FROM shop_payments GROUP BY ALL
)
SELECT order_id,
    CASE WHEN paid IS NULL THEN 'no_payments' WHEN items IS NULL THEN 'no_items'
        WHEN paid > items THEN 'overpaid' ELSE 'underpaid' END AS issue,
    CAST(items AS DOUBLE) AS items_total, CAST(paid AS DOUBLE) AS paid_total,
    CAST(coalesce(paid, 0) - coalesce(items, 0) AS DOUBLE) AS difference
FROM billed FULL JOIN paid USING (order_id)
WHERE paid IS DISTINCT FROM items
