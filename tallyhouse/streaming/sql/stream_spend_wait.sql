-- uses: sku_sales, dim_products
WITH booked AS (
    SELECT short_brand, year, month, coalesce(sum(amount), 0) AS spend, min(arrived_at) AS first_spend_at
    FROM brand_spend_feed
    WHERE short_brand IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT short_brand, year, month, sum(amount) AS sales, min(arrived_at) AS first_sales_at
    FROM sku_sales JOIN dim_products USING (sku_code)
    GROUP BY ALL
)
SELECT short_brand, year, month, spend, coalesce(sales, 0) AS sales_amount, first_spend_at, first_sales_at,
       CASE WHEN first_sales_at IS NULL THEN 'waiting' WHEN sales_amount = 0 THEN 'zero_sales'
            WHEN first_sales_at > first_spend_at THEN 'waited' ELSE 'ready' END AS status
FROM booked LEFT JOIN sold USING (short_brand, year, month)
