-- uses: join_sales_products
SELECT sku_code, short_brand, year, month, amount,
       CASE WHEN short_brand IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
            THEN sum(amount) OVER (PARTITION BY short_brand, year, month) END AS brand_total,
       amount::DOUBLE / nullif(brand_total, 0)::DOUBLE AS share
FROM join_sales_products
