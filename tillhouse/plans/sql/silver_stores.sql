SELECT store_id::VARCHAR AS store_id, s.region_id::VARCHAR AS region_id, store_type, store_name, store_city,
       store_state, store_country, sales_region, sales_district, total_sqft, grocery_sqft
FROM (
    SELECT * FROM stores
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY region_id, store_type, store_name, store_city, store_state, store_country, total_sqft, grocery_sqft
    ) = 1
) s
LEFT JOIN (
    SELECT * FROM sales_regions
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY sales_region, sales_district) = 1
) r ON s.region_id = r.region_id
