-- uses: fact_sales, reader_rights
SELECT user_email, date_trunc('month', transaction_date AT TIME ZONE 'UTC')::DATE AS sale_month,
       count(*) AS sales_rows, sum(quantity)::BIGINT AS units, sum(total_revenue) AS total_revenue
FROM fact_sales JOIN reader_rights ON sees_all_countries OR list_contains(countries, store_country)
GROUP BY ALL
