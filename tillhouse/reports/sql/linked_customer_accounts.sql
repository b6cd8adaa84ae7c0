WITH RECURSIVE residents AS (
    SELECT customer_id, snapshot_ts, [
        nullif(translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        FOR part IN [customer_address, customer_city, customer_state_province]
    ] AS address
    FROM customer_docs WHERE customer_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY snapshot_ts, address) AS other_id
    FROM residents WHERE list_count(address) = 3
), links AS (
    SELECT customer_id, other_id FROM neighbours UNION SELECT other_id, customer_id FROM neighbours
), reached (customer_id, from_id) AS (
    SELECT customer_id, customer_id FROM residents
    UNION
    SELECT other_id, from_id FROM reached JOIN links USING (customer_id) WHERE from_id < other_id
)
SELECT customer_id, min(from_id) AS group_id, count(*) OVER (PARTITION BY min(from_id)) AS group_size
FROM reached GROUP BY customer_id
