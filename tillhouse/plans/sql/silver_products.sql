-- A version is an island of snapshots with equal price and cost.
WITH kept AS (
    SELECT * EXCLUDE (doc_id, snapshot_ts), snapshot_ts AS _ingestion_timestamp,
           [product_retail_price, product_cost] AS tracked
    FROM product_docs
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, snapshot_ts
        ORDER BY product_name, product_retail_price, product_cost, product_description
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _ingestion_timestamp)
            - row_number() OVER (PARTITION BY product_id, tracked ORDER BY _ingestion_timestamp) AS island
    FROM kept
), versions AS (
    SELECT * EXCLUDE (tracked, island), min(_ingestion_timestamp) OVER same AS __start_at
    FROM islands
    WINDOW same AS (PARTITION BY product_id, tracked, island)
    QUALIFY _ingestion_timestamp = max(_ingestion_timestamp) OVER same
)
SELECT *, lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at) AS __end_at FROM versions
