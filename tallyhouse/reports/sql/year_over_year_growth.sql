-- uses: data_mart
WITH skus AS (
    SELECT short_brand, pl_structure_level_1 AS line, year, quarter, sku_code, coalesce(sum(amount), 0) AS amount
    FROM data_mart
    WHERE short_brand IS NOT NULL AND pl_structure_level_1 IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY ALL
), prior_skus AS (
    SELECT short_brand, line, year::BIGINT + 1 AS year, quarter, sku_code, amount AS earlier FROM skus
), prior_brands AS (
    SELECT short_brand, line, year, quarter, sum(earlier) AS prior_amount FROM prior_skus GROUP BY ALL
)
SELECT short_brand, line, skus.year, quarter, sum(amount) AS amount, prior_amount,
       (sum(amount) - prior_amount)::DOUBLE / nullif(abs(prior_amount), 0)::DOUBLE AS growth,
       count(earlier) AS comparable_skus,
       sum(amount - earlier)::DOUBLE / nullif(abs(sum(earlier)), 0)::DOUBLE AS comparable_growth
FROM skus
LEFT JOIN prior_skus USING (short_brand, line, year, quarter, sku_code)
LEFT JOIN prior_brands USING (short_brand, line, year, quarter)
GROUP BY short_brand, line, skus.year, quarter, prior_amount
