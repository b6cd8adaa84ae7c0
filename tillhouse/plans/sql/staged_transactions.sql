-- uses: sales_lines
SELECT * FROM sales_lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY quantity DESC NULLS LAST, customer_id, product_id, store_id, transaction_date
) = 1
