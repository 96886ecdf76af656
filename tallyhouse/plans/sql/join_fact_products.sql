-- uses: fact_table, dim_products
SELECT fact_table.*, short_brand, brand_portfolio_type FROM fact_table LEFT JOIN dim_products USING (sku_code)
