-- uses: sku_sales
WITH yearly AS (
    SELECT year, sku_code, sum(amount) AS amount
    FROM sku_sales
    WHERE sku_code IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
), ranked AS (
    SELECT *, row_number() OVER by_size AS place, sum(amount) OVER by_size AS so_far,
           sum(amount) OVER (PARTITION BY year) AS whole
    FROM yearly
    WINDOW by_size AS (PARTITION BY year ORDER BY amount DESC, sku_code)
), classed AS (
    SELECT year, sku_code, amount, place, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
           CASE WHEN so_far - amount < 0.8 * whole THEN 'A' WHEN so_far - amount < 0.95 * whole THEN 'B' ELSE 'C'
           END AS abc_class
    FROM ranked
)
SELECT classed.*, earlier.abc_class AS prior_class
FROM classed
LEFT JOIN classed earlier ON earlier.sku_code = classed.sku_code AND earlier.year = classed.year::BIGINT - 1
