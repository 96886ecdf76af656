-- uses: join_sales_products
WITH sellers AS (
    SELECT short_brand, year, month, sku_code, (sum(amount) * 100)::HUGEINT AS sales
    FROM join_sales_products GROUP BY ALL HAVING sum(amount) > 0
), pools AS (
    SELECT short_brand, year, month, gl_code_sap, (coalesce(sum(amount), 0) * 100)::HUGEINT AS spend
    FROM brand_spend_feed GROUP BY ALL
), pieces AS (
    SELECT *, abs(spend) * sales // sum(sales) OVER pool AS piece, abs(spend) * sales % sum(sales) OVER pool AS rest
    FROM sellers JOIN pools USING (short_brand, year, month)
    WINDOW pool AS (PARTITION BY short_brand, year, month, gl_code_sap)
), topped_up AS (
    SELECT *, row_number() OVER (same_pool ORDER BY rest DESC, sku_code)
              <= abs(spend) - sum(piece) OVER same_pool AS gets_a_cent
    FROM pieces
    WINDOW same_pool AS (PARTITION BY short_brand, year, month, gl_code_sap)
)
SELECT short_brand, year, month, gl_code_sap, sku_code,
       (sign(spend) * (piece + gets_a_cent::INT))::DECIMAL(36, 0) * 0.01 AS amount
FROM topped_up
