-- uses: dim_customers, dim_calendar, fact_sales, fact_returns, fact_inventory_snapshot
SELECT 'dim_customers' AS table_name, 'Analytics' AS owner_team, 'high' AS data_sensitivity, count(*) AS row_count,
       NULL::DOUBLE AS amount
FROM dim_customers
UNION ALL
SELECT 'dim_products', 'Analytics', 'low', count(*), NULL FROM dim_products
UNION ALL
SELECT 'dim_stores', 'Analytics', 'low', count(*), NULL FROM dim_stores
UNION ALL
SELECT 'dim_calendar', 'DataEngineering', 'low', count(*), NULL FROM dim_calendar
UNION ALL
SELECT 'fact_sales', 'Analytics', 'medium', count(*), sum(total_revenue) FROM fact_sales
UNION ALL
SELECT 'fact_returns', 'Analytics', 'medium', count(*), sum(total_return_cost) FROM fact_returns
UNION ALL
SELECT 'fact_inventory_snapshot', 'Analytics', 'medium', count(*), sum(stock_on_hand) FROM fact_inventory_snapshot
