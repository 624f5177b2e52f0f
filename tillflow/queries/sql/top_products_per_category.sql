WITH
-- include _sold_products
SELECT product_category_name,
    CAST(row_number() OVER (PARTITION BY product_category_name ORDER BY units DESC, product_id) AS INTEGER) AS sales_rank,
    product_id, units, units / sum(units) OVER (PARTITION BY product_category_name) AS unit_share
FROM sold
WHERE product_category_name IS NOT NULL
QUALIFY sales_rank <= 5
