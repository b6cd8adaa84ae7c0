-- uses: fact_inventory_snapshot, fact_sales
SELECT a.*, coalesce(sum(quantity), 0)::BIGINT AS units_28_days,
       28 * if(a.stock_on_hand < 0, 0, a.stock_on_hand)::DOUBLE / sum(quantity) AS days_of_cover
FROM (
    SELECT store_id, product_id, product_name, data_region, inventory_date, stock_on_hand
    FROM fact_inventory_snapshot WHERE store_id IS NOT NULL
    QUALIFY inventory_date = max(inventory_date) OVER (PARTITION BY store_id, product_id) AND reorder_flag = 1
) a
LEFT JOIN fact_sales s ON s.store_id = a.store_id AND s.product_id = a.product_id
    AND transaction_date >= inventory_date - INTERVAL 672 HOURS AND transaction_date < inventory_date
GROUP BY a.store_id, a.product_id, a.product_name, a.data_region, a.inventory_date, a.stock_on_hand
