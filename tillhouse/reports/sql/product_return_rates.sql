-- uses: fact_sales, fact_returns
SELECT p.product_id, coalesce(s.store_country, r.store_country) AS store_country, product_name,
       coalesce(s.units, 0)::BIGINT AS sold_units, coalesce(r.units, 0)::BIGINT AS returned_units,
       returned_units / s.units AS return_rate, coalesce(cost, 0) AS total_return_cost
FROM (SELECT product_id, store_country, sum(quantity) AS units FROM fact_sales GROUP BY ALL) s
FULL JOIN (
    SELECT product_id, store_country, sum(returned_quantity) AS units, sum(total_return_cost) AS cost
    FROM fact_returns GROUP BY ALL
) r ON s.product_id = r.product_id AND s.store_country IS NOT DISTINCT FROM r.store_country
JOIN dim_products p ON p.product_id = coalesce(s.product_id, r.product_id)
