-- Every message of both topics, with its value if that is a whole JSON object.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (
    SELECT 'orders' AS topic, *, decode(msg_value) AS text FROM order_messages
    UNION ALL
    SELECT 'inventory', *, decode(msg_value) FROM inventory_messages
)
