-- Each row of the customer and store dimensions with the values of its filtered columns.
-- uses: dim_customers, dim_stores, protected_columns
SELECT table_name, id, country, [
    cells ->> split_part(name, '.', 3) FOR name IN filtered
    IF starts_with(name, 'gold.' || table_name || '.') AND json_exists(cells, split_part(name, '.', 3))
] AS tested
FROM (
    SELECT 'dim_customers', customer_id, customer_country, to_json(c) FROM dim_customers c
    UNION ALL
    SELECT 'dim_stores', store_id, store_country, to_json(s) FROM dim_stores s
) dimension_rows (table_name, id, country, cells), protected_columns
