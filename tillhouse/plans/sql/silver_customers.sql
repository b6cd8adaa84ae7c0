-- A version is an island of snapshots with equal tracked values.
WITH kept AS (
    SELECT * EXCLUDE (doc_id, snapshot_ts), snapshot_ts AS _ingestion_timestamp,
           [customer_address, customer_city, customer_state_province, marital_status, yearly_income, member_card]
               AS tracked
    FROM customer_docs
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_ts
        ORDER BY first_name, last_name, customer_address, customer_city, customer_state_province, customer_country,
                 marital_status, yearly_income, member_card, service_note
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingestion_timestamp)
            - row_number() OVER (PARTITION BY customer_id, tracked ORDER BY _ingestion_timestamp) AS island
    FROM kept
), versions AS (
    SELECT * EXCLUDE (tracked, island), min(_ingestion_timestamp) OVER same AS __start_at
    FROM islands
    WINDOW same AS (PARTITION BY customer_id, tracked, island)
    QUALIFY _ingestion_timestamp = max(_ingestion_timestamp) OVER same
)
SELECT *, lead(__start_at) OVER (PARTITION BY customer_id ORDER BY __start_at) AS __end_at FROM versions
