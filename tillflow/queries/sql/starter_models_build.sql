WITH starter AS (
    SELECT review_score AS id FROM shop_reviews UNION ALL VALUES (1), (NULL)
), models AS (
    SELECT 'starter_table' AS model, 'table' AS materialization, id FROM starter
    UNION ALL SELECT 'starter_filtered', 'view', id FROM starter WHERE id = 1
    UNION ALL SELECT 'starter_not_null', 'view', id FROM starter WHERE id IS NOT NULL
)
SELECT model, materialization, CAST(sum(n) AS BIGINT) AS model_rows,
    count(*) FILTER (id IS NOT NULL AND n > 1) AS unique_failures,
    CAST(coalesce(sum(n) FILTER (id IS NULL), 0) AS BIGINT) AS not_null_failures
FROM (SELECT *, count(*) AS n FROM models GROUP BY model, materialization, id)
GROUP BY ALL
