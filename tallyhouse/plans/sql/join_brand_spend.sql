-- uses: sales_share
SELECT short_brand, year, month, sku_code, gl_code_sap, spend.amount, sale.amount AS sales, brand_total
FROM sales_share sale JOIN brand_spend_feed spend USING (short_brand, year, month)
