-- uses: align_measures, dim_products
SELECT short_brand, year, (month + 2) // 3 AS quarter,
       sum(gross_sales) AS gross_sales, sum(duties) AS duties, sum(discounts) AS discounts, sum(nsv) AS nsv,
       count(*) AS sku_months, sum(nsv)::DOUBLE / nullif(sum(gross_sales), 0)::DOUBLE AS net_ratio
FROM align_measures LEFT JOIN dim_products USING (sku_code)
WHERE month BETWEEN 1 AND 12 AND nsv IS NOT NULL
GROUP BY ALL
