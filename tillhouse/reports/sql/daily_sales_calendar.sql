-- uses: dated_sales
SELECT *,
       sum(revenue) OVER (PARTITION BY data_region ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING)
           AS revenue_7_days,
       sum(revenue) OVER (PARTITION BY data_region, date_trunc('month', calendar_date) ORDER BY calendar_date)
           AS revenue_month_to_date
FROM (
    SELECT calendar_date, grid.data_region, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(total_revenue), 0) AS revenue
    FROM (
        SELECT data_region, unnest((SELECT list_distinct(list(calendar_date)) FROM calendar_days)) AS calendar_date
        FROM (SELECT DISTINCT data_region FROM dated_sales)
    ) grid
    LEFT JOIN dated_sales s ON sale_day = calendar_date AND s.data_region IS NOT DISTINCT FROM grid.data_region
    GROUP BY ALL
)
