-- uses: silver_transactions
WITH contents AS (
    SELECT DISTINCT store_id || '/' || customer_id || '/' || (transaction_date AT TIME ZONE 'UTC')::DATE AS basket,
           product_id
    FROM silver_transactions WHERE basket IS NOT NULL AND product_id IS NOT NULL
), supported AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents
)
SELECT *, pair_baskets * (SELECT count(DISTINCT basket) FROM contents) / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
           b.baskets AS baskets_b
    FROM supported a JOIN supported b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
