-- uses: sku_products
SELECT sku_code, short_brand, portfolio_type AS brand_portfolio_type,
       '2024-08-01 00:00:00' AS st_date_portfolio, '9999-01-01 01:01:24' AS end_date_portfolio
FROM sku_products
WHERE sku_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_code ORDER BY row_no) = 1
