-- uses: sku_sales, dim_products
SELECT sku_code, year, month, amount, short_brand FROM sku_sales JOIN dim_products USING (sku_code)
