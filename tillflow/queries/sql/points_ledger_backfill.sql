WITH
-- include _order_points
SELECT order_id, customer_id, award_time, points,
    CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY award_time, order_id) AS BIGINT) AS running_points
FROM awards
WHERE award_time <= TIMESTAMP '2024-06-30 12:00:00'
