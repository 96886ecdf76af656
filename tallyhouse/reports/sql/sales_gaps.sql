-- uses: monthly_sales
WITH present AS (
    SELECT sku_code, make_date(year, month, 1) AS first_day,
           lag(make_date(year, month, 1)) OVER (PARTITION BY sku_code ORDER BY period) AS previous_day
    FROM monthly_sales
)
SELECT sku_code, (previous_day + INTERVAL 1 MONTH)::DATE AS gap_start, (first_day - INTERVAL 1 MONTH)::DATE AS gap_end,
       date_diff('month', previous_day, first_day)::INT - 1 AS months
FROM present
WHERE months > 0
