-- uses: sku_postings
SELECT gl_code_sap, amount, year, month, sku_code, source FROM sku_postings
