-- uses: protected_rows
SELECT user_email, table_name,
       if(list_contains(hidden_pii, country_column), '***MASKED_PII***', cells[country_column]) AS country,
       if(list_contains(hidden_pii, region_column), '***MASKED_PII***', cells[region_column]) AS region,
       sum(copies)::BIGINT AS row_count,
       sum(copies * len([
           name FOR name IN hidden_pii
           IF NOT regexp_matches(table_name || '.' || name, 'silver_customers.customer_id|[.]_|_sqft')
       ]))::BIGINT AS pii_masked_cells,
       sum(copies * len(hidden_names))::BIGINT AS name_masked_cells
FROM protected_rows
WHERE allowed
GROUP BY ALL
