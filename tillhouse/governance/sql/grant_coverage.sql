-- uses: dim_customers, dim_stores
WITH tested AS (
    SELECT grant_kind, grant_value, count(*) AS row_count
    FROM (
        SELECT 'country', customer_country FROM dim_customers
        UNION ALL
        SELECT 'country', store_country FROM dim_stores
        UNION ALL
        SELECT 'region', sales_region FROM dim_stores
    ) cells (grant_kind, grant_value)
    GROUP BY ALL
), held AS (
    SELECT grant_kind, grant_value, count(DISTINCT user_email) AS readers
    FROM reader_grants WHERE grant_kind IN ('country', 'region') GROUP BY ALL
)
SELECT grant_kind, grant_value, coalesce(held.readers, 0) AS readers, coalesce(tested.row_count, 0) AS row_count,
       CASE WHEN held.readers IS NULL THEN 'unreachable' WHEN tested.row_count IS NULL THEN 'unused' ELSE 'granted' END
           AS status
FROM tested FULL JOIN held USING (grant_kind, grant_value)
