SELECT catalog_name, tag_name, tag_value,
       count(DISTINCT (schema_name, table_name)) FILTER (column_name IS NULL) AS tagged_tables,
       count(DISTINCT (schema_name, table_name, column_name)) FILTER (column_name IS NOT NULL) AS tagged_columns,
       count(DISTINCT (schema_name, table_name)) FILTER (column_name IS NOT NULL) AS tables_with_tagged_columns
FROM catalog_tags WHERE tag_name IS NOT NULL
GROUP BY ALL
