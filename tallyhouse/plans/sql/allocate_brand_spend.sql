-- uses: brand_allocations
SELECT gl_code_sap, amount, year, month, sku_code FROM brand_allocations
