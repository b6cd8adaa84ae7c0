-- uses: dated_sales, silver_customers
SELECT sale_month, member_card, yearly_income, count(*) AS sales_rows, count(DISTINCT s.customer_id) AS customers,
       sum(total_revenue) AS total_revenue
FROM dated_sales s
LEFT JOIN silver_customers c ON c.customer_id::VARCHAR = s.customer_id
    AND __start_at <= transaction_date AND transaction_date < coalesce(__end_at, 'infinity')
GROUP BY ALL
