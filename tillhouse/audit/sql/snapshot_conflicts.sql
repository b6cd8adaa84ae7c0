WITH documents AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, snapshot_ts, to_json(c) AS body FROM customer_docs c
    UNION ALL
    SELECT 'product', product_id, snapshot_ts, to_json(p) FROM product_docs p
), cells AS (
    SELECT *, unnest(json_keys(body)) AS field, generate_subscripts(json_keys(body), 1) AS place FROM documents
), differing AS (
    SELECT entity, entity_id, snapshot_ts, field, place, count(*) AS documents
    FROM cells
    WHERE entity_id IS NOT NULL AND field != 'doc_id'
    GROUP BY ALL
    HAVING count(DISTINCT [body ->> field]) > 1
)
SELECT entity, entity_id, snapshot_ts, documents, string_agg(field, ',' ORDER BY place) AS differing_fields
FROM differing
GROUP BY ALL
