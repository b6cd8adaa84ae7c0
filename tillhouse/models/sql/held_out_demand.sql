-- Every column of the demand forecast but the prediction.
-- uses: silver_transactions
WITH daily AS (
    SELECT store_id, (transaction_date AT TIME ZONE 'UTC')::DATE AS forecast_date, sum(quantity) AS units
    FROM silver_transactions WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT store_id, forecast_date, coalesce(units, 0)::BIGINT AS actual_units, baseline_units
FROM (
    SELECT store_id, DATE '2024-12-04' + unnest(range(28))::INTEGER AS forecast_date,
           coalesce(sum(units) FILTER (daily.forecast_date >= DATE '2024-12-04' - 56), 0) / 56 AS baseline_units
    FROM daily WHERE daily.forecast_date < DATE '2024-12-04' GROUP BY store_id
) LEFT JOIN daily USING (store_id, forecast_date)
