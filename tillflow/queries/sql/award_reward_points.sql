WITH
-- include _order_points
, earned AS (
    SELECT customer_id, CAST(sum(points) AS BIGINT) AS points_earned
    FROM awards WHERE award_time = TIMESTAMP '2024-06-30 12:00:00' GROUP BY ALL
)
SELECT customer_id, points_earned, c.reward_points + coalesce(points_earned, 0) AS reward_points,
    c.reward_points + points_earned AS strict_reward_points
FROM shop_customers c LEFT JOIN earned USING (customer_id)
