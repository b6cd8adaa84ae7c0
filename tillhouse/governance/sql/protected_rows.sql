-- The rows of the four protected tables for every reader, with the cells that are hidden from them.
-- Of the sales fact, only country and region are looked at.
-- uses: silver_customers, dim_customers, dim_stores, fact_sales, protected_columns, reader_rights
SELECT user_email, table_name, cells, copies, country_column, region_column,
       if(sees_pii, [], personal) AS hidden_pii,
       [name FOR name IN if(sees_names OR table_name <> 'silver_customers', [], ['first_name', 'last_name'])
        IF NOT list_contains(hidden_pii, name)] AS hidden_names,
       (sees_all_countries OR (list_count(tested) = len(tested) AND list_has_all(countries, tested)))
       AND (sees_all_regions OR region_column IS NULL OR coalesce(list_contains(regions, cells[region_column]), false))
       AS allowed
FROM (
    SELECT *, [name FOR name IN map_keys(cells) IF list_contains(masked, prefix || name)] AS personal,
           [cells[name] FOR name IN map_keys(cells) IF list_contains(filtered, prefix || name)] AS tested
    FROM (
        SELECT table_name, area || '.' || table_name || '.' AS prefix, country_column, region_column,
               line::MAP(VARCHAR, VARCHAR) AS cells, count(*) AS copies
        FROM (
            SELECT 'silver', 'silver_customers', 'customer_country', NULL, to_json(t) FROM silver_customers t
            UNION ALL SELECT 'gold', 'dim_customers', 'customer_country', NULL, to_json(t) FROM dim_customers t
            UNION ALL SELECT 'gold', 'dim_stores', 'store_country', 'sales_region', to_json(t) FROM dim_stores t
            UNION ALL SELECT 'gold', 'fact_sales', 'store_country', 'data_region', to_json(t)
            FROM (SELECT store_country, data_region FROM fact_sales) t
        ) lines (area, table_name, country_column, region_column, line)
        GROUP BY ALL
    ), protected_columns
), reader_rights
WHERE known OR user_email = 'nobody@example.com'
