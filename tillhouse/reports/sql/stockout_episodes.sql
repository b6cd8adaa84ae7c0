-- uses: silver_inventory
SELECT store_id, product_id, min(inventory_date) AS started_at, max(inventory_date) AS last_empty_at,
       last(next_date ORDER BY inventory_date) AS restocked_at, count(*) AS readings,
       (epoch_us(restocked_at) - epoch_us(started_at)) / 86400e6 AS days_out
FROM (
    SELECT *, lead(inventory_date) OVER shelf AS next_date, count(*) FILTER (stock_on_hand > 0) OVER shelf AS episode
    FROM silver_inventory WHERE COLUMNS(* EXCLUDE (reorder_flag)) IS NOT NULL
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY inventory_date)
)
WHERE stock_on_hand <= 0
GROUP BY store_id, product_id, episode
