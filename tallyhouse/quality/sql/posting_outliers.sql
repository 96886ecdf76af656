-- uses: sku_postings
WITH postings AS (
    FROM sku_postings WHERE sku_code IS NOT NULL AND amount IS NOT NULL
), medians AS (
    SELECT source, sku_code, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM postings GROUP BY ALL HAVING count(*) >= 8
), measured AS (
    SELECT *, abs(amount::DECIMAL(38, 2) - median_amount) AS deviation
    FROM postings JOIN medians USING (source, sku_code)
), spreads AS (
    SELECT source, sku_code, list_sort(list(deviation))[(count(*) + 1) // 2] AS median_deviation
    FROM measured GROUP BY ALL
)
SELECT source, sku_code, delivery_id, year, month, amount, median_amount, median_deviation
FROM measured JOIN spreads USING (source, sku_code)
WHERE median_deviation > 0 AND deviation > 20 * median_deviation
