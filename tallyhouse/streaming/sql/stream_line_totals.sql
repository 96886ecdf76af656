-- uses: sku_postings, dim_products, dim_accounts
SELECT short_brand, year, month, if(source = 'Sales.xlsx', 'Gross sales', pl_structure_level_1) AS line,
       count(*) AS row_count, coalesce(sum(amount), 0) AS amount, max(arrived_at) AS last_arrived_at
FROM sku_postings LEFT JOIN dim_products USING (sku_code) LEFT JOIN dim_accounts USING (gl_code_sap)
GROUP BY ALL
