-- uses: align_measures, dim_products
WITH losses AS (
    SELECT sku_code, st_contribution, make_date(year, month, 1) AS first_day,
           year * 12 + month - row_number() OVER (PARTITION BY sku_code ORDER BY year, month) AS streak
    FROM align_measures
    WHERE st_contribution < 0 AND year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
)
SELECT sku_code, min(first_day) AS streak_start, max(first_day) AS streak_end, count(*)::INT AS months,
       sum(st_contribution) AS total_loss, short_brand
FROM losses LEFT JOIN dim_products USING (sku_code)
GROUP BY sku_code, short_brand, streak
HAVING count(*) >= 3
