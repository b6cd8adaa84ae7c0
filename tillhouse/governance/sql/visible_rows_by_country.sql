-- uses: visible_dimension_rows
SELECT user_email, table_name, country, count(*) AS row_count FROM visible_dimension_rows WHERE known GROUP BY ALL
