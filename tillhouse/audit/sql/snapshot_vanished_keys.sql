WITH documents AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, snapshot_ts FROM customer_docs
    UNION ALL
    SELECT 'product', product_id, snapshot_ts FROM product_docs
), seen AS (
    SELECT entity, entity_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
    FROM documents WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT seen.*, count(*) AS snapshots_missed
FROM seen JOIN (SELECT DISTINCT entity, snapshot_ts FROM documents) USING (entity)
WHERE snapshot_ts > last_seen
GROUP BY ALL
