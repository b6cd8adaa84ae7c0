-- uses: sales_lines
SELECT transaction_id, source_type, sum(copies)::BIGINT AS input_rows, count(*) AS variants,
       count(DISTINCT store_id) AS store_count, any_value(quantity) FILTER (place = 1) AS kept_quantity,
       coalesce(sum(quantity) FILTER (place > 1 AND quantity > 0), 0)::BIGINT AS lost_units
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY quantity DESC NULLS LAST) AS place
    FROM (SELECT *, count(*) AS copies FROM sales_lines GROUP BY ALL)
)
GROUP BY ALL
HAVING count(*) > 1
