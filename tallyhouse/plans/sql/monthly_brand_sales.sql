-- uses: monthly_sales, dim_products
SELECT short_brand, period, sum(amount) AS amount
FROM monthly_sales JOIN dim_products USING (sku_code)
WHERE short_brand IS NOT NULL
GROUP BY short_brand, period
