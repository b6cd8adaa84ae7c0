-- uses: dated_sales
SELECT data_region, sale_month,
       (row_number() OVER (PARTITION BY data_region, sale_month ORDER BY units DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units, total_revenue
FROM (
    SELECT data_region, sale_month, product_id, sum(quantity)::BIGINT AS units, sum(total_revenue) AS total_revenue
    FROM dated_sales WHERE sale_month IS NOT NULL GROUP BY ALL
) JOIN dim_products USING (product_id)
QUALIFY sales_rank <= 10
