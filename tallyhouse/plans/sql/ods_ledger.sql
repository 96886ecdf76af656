-- uses: resolve_sales_account, allocate_brand_spend
SELECT * FROM resolve_sales_account
UNION ALL BY NAME
SELECT * FROM allocate_brand_spend
