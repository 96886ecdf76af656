-- uses: sku_products
SELECT sku_code, count(*) AS copies FROM sku_products WHERE sku_code IS NOT NULL GROUP BY ALL HAVING copies > 1
