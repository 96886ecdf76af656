-- uses: join_sales_products, dim_products
WITH sold AS (
    SELECT short_brand, year, month, coalesce(sum(amount), 0) AS sales FROM join_sales_products GROUP BY ALL
)
SELECT delivery_id, gl_code_sap, amount, year, month, short_brand,
       CASE WHEN short_brand IS NULL OR year IS NULL OR month IS NULL THEN 'missing_key'
            WHEN NOT EXISTS (FROM dim_products p WHERE p.short_brand = spend.short_brand) THEN 'unknown_brand'
            WHEN sales IS NULL THEN 'no_sales'
            ELSE 'zero_sales' END AS reason
FROM brand_spend_feed spend LEFT JOIN sold USING (short_brand, year, month)
WHERE coalesce(sales, 0) = 0
