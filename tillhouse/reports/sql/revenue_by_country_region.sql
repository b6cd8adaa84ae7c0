-- uses: fact_sales
SELECT CASE grouping(store_country, data_region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END
           AS total_level,
       store_country, data_region, count(*) AS sales_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT customer_id) AS customers, sum(total_revenue) AS total_revenue, sum(total_profit) AS total_profit
FROM fact_sales
GROUP BY ROLLUP (store_country, data_region)
