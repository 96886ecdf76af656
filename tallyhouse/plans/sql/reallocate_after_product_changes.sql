-- uses: allocate_brand_spend, upsert_products, sku_sales
WITH rebranded AS (
    SELECT sku_code, short_brand, year, month, (amount::DECIMAL(38, 2) * 100)::HUGEINT AS sales,
           (sum(amount) OVER (PARTITION BY short_brand, year, month) * 100)::HUGEINT AS denominator
    FROM sku_sales JOIN upsert_products USING (sku_code)
), rounded AS (
    SELECT sku_code, year, month, (amount::DECIMAL(38, 2) * 100)::HUGEINT * sales AS numerator,
           sign(numerator) * sign(denominator)
           * ((2 * abs(numerator) + abs(denominator)) // (2 * abs(denominator))) AS cents
    FROM rebranded JOIN brand_spend_feed USING (short_brand, year, month)
    WHERE denominator <> 0
), both_states AS (
    SELECT sku_code, year, month, amount AS earlier FROM allocate_brand_spend
    UNION ALL BY NAME
    SELECT sku_code, year, month, TRY_CAST(TRY_CAST(cents AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS later
    FROM rounded
)
SELECT sku_code, year, month, coalesce(sum(earlier), 0) AS amount_before, coalesce(sum(later), 0) AS amount_after,
       amount_after - amount_before AS difference
FROM both_states
GROUP BY sku_code, year, month
HAVING difference <> 0
