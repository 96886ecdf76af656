-- uses: align_measures, dim_products
WITH cells AS (
    SELECT brand_portfolio_type, year, (month + 2) // 3 AS quarter, count(*) AS sku_months,
           count(*) FILTER (gross_profit < 0) AS negative_count,
           list_sort(list(gross_profit::DOUBLE / nsv::DOUBLE)) AS margins,
           sum(gross_profit)::DOUBLE / sum(nsv)::DOUBLE AS weighted_margin
    FROM align_measures LEFT JOIN dim_products USING (sku_code)
    WHERE month BETWEEN 1 AND 12 AND gross_profit IS NOT NULL AND nsv > 0
    GROUP BY ALL
)
SELECT brand_portfolio_type, year, quarter, sku_months, negative_count,
       margins[(sku_months + 9) // 10] AS p10, margins[(sku_months + 1) // 2] AS p50,
       margins[(9 * sku_months + 9) // 10] AS p90, weighted_margin
FROM cells
