-- uses: sku_postings
SELECT source, sku_code, count(*) AS posting_rows, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS feed_rows
FROM sku_postings
WHERE sku_code IS NOT NULL
GROUP BY source, sku_code
QUALIFY posting_rows >= 0.002 * feed_rows
