-- uses: silver_stores
SELECT * FROM silver_stores
