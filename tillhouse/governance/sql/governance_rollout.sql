SELECT catalog_name, schema_name, table_name, column_name, 'pii_column_mask' AS policy_name,
       'Admin,Data_Compliance,pipeline_service_principals' AS exempt_groups
FROM catalog_tags WHERE column_name IS NOT NULL AND tag_name = 'classification' AND tag_value = 'PII'
UNION
SELECT catalog_name, schema_name, table_name, column_name, 'country_row_filter', 'Admin,pipeline_service_principals'
FROM catalog_tags WHERE tag_name = 'data_country'
QUALIFY column_name IS NOT NULL
    AND bool_or(column_name IS NULL) OVER (PARTITION BY catalog_name, schema_name, table_name)
