-- Every column of the stock-out scores but the risk.
-- uses: silver_inventory
SELECT store_id, product_id, inventory_date, stock_on_hand,
       lead(stock_on_hand) OVER (PARTITION BY store_id, product_id ORDER BY inventory_date) <= 0 AS ran_out
FROM silver_inventory WHERE COLUMNS(* EXCLUDE (reorder_flag)) IS NOT NULL
QUALIFY stock_on_hand > 0 AND ran_out IS NOT NULL AND inventory_date >= TIMESTAMPTZ '2024-12-01 00:00:00Z'
