WITH
-- include _order_points
SELECT customer_id, reward_points, count(*) AS pending_orders, CAST(sum(points) AS BIGINT) AS pending_points,
    min(award_time) AS next_award_time
FROM awards JOIN shop_customers USING (customer_id)
WHERE delivered_at <= TIMESTAMP '2024-06-30 12:00:00' AND award_time > TIMESTAMP '2024-06-30 12:00:00'
GROUP BY ALL
