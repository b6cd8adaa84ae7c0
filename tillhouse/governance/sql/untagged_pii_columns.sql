SELECT * EXCLUDE (protected),
       count(*) FILTER (protected) OVER (PARTITION BY catalog_name, column_name) AS protected_namesakes
FROM (
    SELECT catalog_name, schema_name, table_name, column_name,
           count(*) FILTER (tag_name = 'classification' AND tag_value = 'PII') > 0 AS protected
    FROM catalog_tags WHERE column_name IS NOT NULL GROUP BY ALL
)
QUALIFY NOT protected AND protected_namesakes > 0
