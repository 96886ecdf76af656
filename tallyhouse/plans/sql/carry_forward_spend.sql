-- uses: unallocated_spend, monthly_sales, monthly_brand_sales, dim_products
WITH waiting AS (
    SELECT short_brand, year AS spend_year, month AS spend_month, coalesce(sum(amount), 0) AS spend
    FROM unallocated_spend
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), targets AS (
    SELECT w.*, b.period, (b.amount * 100)::HUGEINT AS denominator
    FROM waiting w JOIN monthly_brand_sales b USING (short_brand)
    WHERE b.period > spend_year * 12 + spend_month - 1 AND b.amount <> 0
    QUALIFY row_number() OVER (PARTITION BY short_brand, spend_year, spend_month ORDER BY b.period) = 1
), operands AS (
    SELECT *, (spend * 100)::HUGEINT * (amount * 100)::HUGEINT AS numerator
    FROM monthly_sales JOIN dim_products USING (sku_code) JOIN targets USING (short_brand, period)
)
SELECT short_brand, spend_year, spend_month, year, month, sku_code,
       (sign(numerator) * sign(denominator)
        * ((2 * abs(numerator) + abs(denominator)) // (2 * abs(denominator))))::DECIMAL(36, 0) * 0.01 AS amount
FROM operands
