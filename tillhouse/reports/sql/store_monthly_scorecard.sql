-- uses: dated_sales, fact_returns
WITH monthly AS (
    SELECT store_id, report_month, coalesce(revenue, 0) AS total_revenue, coalesce(profit, 0) AS total_profit,
           coalesce(cost, 0) AS total_return_cost, coalesce(buyers, 0) AS customers
    FROM (
        SELECT store_id, sale_month AS report_month, sum(total_revenue) AS revenue, sum(total_profit) AS profit,
               count(DISTINCT customer_id) AS buyers
        FROM dated_sales GROUP BY ALL
    ) FULL JOIN (
        SELECT store_id, date_trunc('month', return_date AT TIME ZONE 'UTC')::DATE AS report_month,
               sum(total_return_cost) AS cost
        FROM fact_returns GROUP BY ALL
    ) USING (store_id, report_month)
    WHERE store_id IS NOT NULL AND report_month IS NOT NULL
)
SELECT m.store_id, m.report_month, store_type, m.total_revenue, m.total_profit, m.total_return_cost, m.customers,
       if(total_sqft > 0, m.total_revenue / total_sqft, NULL) AS revenue_per_sqft,
       earlier.total_revenue AS previous_revenue
FROM monthly m
LEFT JOIN dim_stores s ON s.store_id = m.store_id
LEFT JOIN monthly earlier ON earlier.store_id = m.store_id AND earlier.report_month + INTERVAL 1 MONTH = m.report_month
