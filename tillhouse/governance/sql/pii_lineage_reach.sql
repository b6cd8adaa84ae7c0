-- uses: parsed_events, governance_rollout
WITH RECURSIVE edges AS (
    SELECT DISTINCT input ->> '$' AS input, output ->> '$' AS output
    FROM (
        SELECT unnest(json_extract(body, '$.flow_definition.input_datasets[*]')) AS input,
               json_extract(body, '$.flow_definition.output_dataset') AS output
        FROM parsed_events WHERE event_type = 'flow_definition'
    )
    WHERE json_type(input) = 'VARCHAR' AND json_type(output) = 'VARCHAR'
), reached (dataset, hops, nearest_source) USING KEY (dataset) AS (
    SELECT DISTINCT concat_ws('.', catalog_name, schema_name, table_name) AS source, 0, source
    FROM governance_rollout WHERE policy_name = 'pii_column_mask'
    UNION ALL
    SELECT output, min(hops) + 1, min(nearest_source)
    FROM reached JOIN edges ON input = dataset
    WHERE output NOT IN (SELECT dataset FROM recurring.reached)
    GROUP BY output
)
SELECT * FROM reached
