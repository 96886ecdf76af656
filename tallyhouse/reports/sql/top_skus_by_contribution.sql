-- uses: align_measures, dim_products
WITH yearly AS (
    SELECT brand_portfolio_type, year, sku_code, sum(st_contribution) AS contribution, count(*) AS months
    FROM align_measures LEFT JOIN dim_products USING (sku_code)
    WHERE st_contribution IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, 'best' AS side,
           row_number() OVER (PARTITION BY brand_portfolio_type, year ORDER BY contribution DESC, sku_code) AS place
    FROM yearly
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY brand_portfolio_type, year ORDER BY contribution, sku_code)
    FROM yearly
)
SELECT brand_portfolio_type, year, side, place::INT AS place, sku_code, contribution, months
FROM placed
WHERE place <= 10
