-- uses: silver_refresh
SELECT concat_ws('.', 'retail', quality, table_name) AS output_dataset,
       'retail.bronze.' || unnest(inputs) AS input_dataset, row_count AS rows_written
FROM silver_refresh
JOIN (
    VALUES ('silver_transactions', ['transactions', 'raw_orders']),
           ('quarantine_transactions', ['transactions', 'raw_orders']),
           ('silver_stores', ['stores', 'regions']),
           ('silver_returns', ['returns']),
           ('silver_inventory', ['raw_inventory']),
           ('silver_customers', ['raw_customers']),
           ('silver_products', ['raw_products'])
) flows (table_name, inputs) USING (table_name)
