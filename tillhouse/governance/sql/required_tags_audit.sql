SELECT catalog_name, table_name, coalesce(team, 'MISSING') AS owner_team_status,
       coalesce(sensitivity, 'MISSING') AS data_sensitivity_status
FROM (
    SELECT catalog_name, table_name,
           min(tag_value) FILTER (column_name IS NULL AND tag_name = 'owner_team') AS team,
           min(tag_value) FILTER (column_name IS NULL AND tag_name = 'data_sensitivity') AS sensitivity
    FROM catalog_tags
    WHERE schema_name = 'gold' AND NOT regexp_matches(table_name, '^(..materialization|event.log)', 's')
    GROUP BY ALL
)
WHERE team IS NULL OR sensitivity IS NULL
