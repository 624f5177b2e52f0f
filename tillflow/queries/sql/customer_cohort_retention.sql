WITH purchases AS (
    SELECT customer_unique_id AS person, CAST(date_trunc('month', timezone('UTC', order_purchase_timestamp)) AS DATE) AS month
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), people AS (
    SELECT person, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases GROUP BY person
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(DISTINCT person) AS active_people, cohort_size, count(DISTINCT person) / cohort_size AS retention
FROM purchases JOIN people USING (person)
GROUP BY cohort_month, months_since, cohort_size
