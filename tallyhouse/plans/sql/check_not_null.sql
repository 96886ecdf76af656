-- uses: sku_products
SELECT * FROM sku_products WHERE sku_code IS NULL
