SELECT topic,
    nullif(regexp_extract(topic,
        '^shop-db\.shop_db\.(CUSTOMERS|SELLERS|PRODUCTS|ORDERS|ITEMS|PAYMENTS|REVIEWS|PRODUCT_CATEGORIES)$', 1), '')
        || '_CDC' AS target_table,
    count(*) AS rows_read, count(DISTINCT (topic_partition, topic_offset)) AS messages,
    count(DISTINCT record_key) AS distinct_keys,
    count(DISTINCT (topic_partition, topic_offset)) FILTER (record_content IS NULL) AS tombstones,
    timezone('UTC', min(arrived_at)) AS first_arrival, timezone('UTC', max(arrived_at)) AS last_arrival
FROM change_log
GROUP BY topic
