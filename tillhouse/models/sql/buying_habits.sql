-- Every column of the customer segments but the segment.
-- uses: dated_sales
SELECT customer_id, (DATE '2025-01-01' - max(sale_day))::INTEGER AS recency_days,
       count(DISTINCT sale_day)::INTEGER AS visit_days, coalesce(sum(total_revenue), 0) AS revenue
FROM dated_sales WHERE customer_id IS NOT NULL AND year(sale_day) = 2024
GROUP BY ALL
