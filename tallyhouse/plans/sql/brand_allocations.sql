-- uses: join_brand_spend
WITH operands AS (
    SELECT *, (amount::DECIMAL(38, 2) * 100)::HUGEINT * (sales::DECIMAL(38, 2) * 100)::HUGEINT AS numerator,
           (brand_total * 100)::HUGEINT AS denominator
    FROM join_brand_spend
    WHERE brand_total <> 0
), rounded AS (
    SELECT *, sign(numerator) * sign(denominator)
              * ((2 * abs(numerator) + abs(denominator)) // (2 * abs(denominator))) AS cents
    FROM operands
)
SELECT gl_code_sap, TRY_CAST(TRY_CAST(cents AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount,
       year, month, sku_code, short_brand
FROM rounded
