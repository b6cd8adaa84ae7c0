-- The sales fact with the UTC day and month of each sale.
-- uses: fact_sales
SELECT *, (transaction_date AT TIME ZONE 'UTC')::DATE AS sale_day, date_trunc('month', sale_day)::DATE AS sale_month
FROM fact_sales
