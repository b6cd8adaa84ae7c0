-- uses: fact_inventory_snapshot, fact_sales, fact_returns
SELECT *, units_sold - units_returned + closing_stock - opening_stock AS unexplained_units
FROM (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0)::BIGINT FROM fact_sales s
        WHERE s.store_id = i.store_id AND s.product_id = i.product_id
          AND transaction_date >= opened_at AND transaction_date < closed_at
    ) AS units_sold, (
        SELECT coalesce(sum(returned_quantity), 0)::BIGINT FROM fact_returns r
        WHERE r.store_id = i.store_id AND r.product_id = i.product_id
          AND return_date >= opened_at AND return_date < closed_at
    ) AS units_returned
    FROM (
        SELECT store_id, product_id, data_region, lag(inventory_date) OVER shelf AS opened_at,
               inventory_date AS closed_at, lag(stock_on_hand) OVER shelf AS opening_stock,
               stock_on_hand AS closing_stock
        FROM fact_inventory_snapshot
        WHERE store_id IS NOT NULL AND inventory_date IS NOT NULL AND stock_on_hand IS NOT NULL
        WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY inventory_date)
    ) i
    WHERE opened_at IS NOT NULL
)
