-- uses: silver_customers, silver_products
WITH versions AS (
    SELECT 'customer' AS entity, customer_id AS id, __start_at, to_json(c) AS body,
           unnest(['customer_address', 'customer_city', 'customer_state_province',
                   'marital_status', 'yearly_income', 'member_card']) AS attribute
    FROM silver_customers c
    UNION ALL
    SELECT 'product', product_id, __start_at, to_json(p), unnest(['product_retail_price', 'product_cost'])
    FROM silver_products p
), steps AS (
    SELECT entity, __start_at AS snapshot_ts, attribute,
           lag(body ->> attribute) OVER earlier AS old_value, body ->> attribute AS new_value
    FROM versions
    WINDOW earlier AS (PARTITION BY entity, id, attribute ORDER BY __start_at)
    QUALIFY row_number() OVER earlier > 1
)
SELECT entity, snapshot_ts, attribute,
       count(*) FILTER (old_value != new_value) AS changed,
       count(*) FILTER (old_value IS NULL) AS filled,
       count(*) FILTER (new_value IS NULL) AS cleared
FROM steps
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
