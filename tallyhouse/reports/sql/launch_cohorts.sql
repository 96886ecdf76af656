-- uses: monthly_sales
WITH active AS (
    SELECT *, min(period) OVER (PARTITION BY sku_code) AS launch, launch // 12 AS launch_year,
           launch % 12 // 3 + 1 AS launch_quarter
    FROM monthly_sales
    WHERE amount > 0
), cohorts AS (
    SELECT launch_year, launch_quarter, count(DISTINCT sku_code) AS cohort_skus FROM active GROUP BY ALL
)
SELECT launch_year, launch_quarter, period - launch AS age_months, cohort_skus,
       count(*) AS active_skus, sum(amount) AS amount
FROM active JOIN cohorts USING (launch_year, launch_quarter)
GROUP BY ALL
