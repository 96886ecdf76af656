-- uses: all_feeds, extract_ledger
WITH cells AS (
    SELECT source, arrived_at, 'amount' AS column_name, amount AS number, NULL::VARCHAR AS words FROM all_feeds
    UNION ALL SELECT source, arrived_at, 'year', year, NULL FROM all_feeds
    UNION ALL SELECT source, arrived_at, 'month', month, NULL FROM all_feeds
    UNION ALL SELECT source, arrived_at, 'sku_code', NULL, sku_code FROM extract_ledger
    UNION ALL SELECT source, arrived_at, 'gl_code_sap', NULL, gl_code_sap FROM all_feeds WHERE source <> 'Sales.xlsx'
    UNION ALL SELECT 'A&P by Brand.xlsx', arrived_at, 'short_brand', NULL, short_brand FROM brand_spend_feed
)
SELECT source, date_trunc('month', arrived_at)::DATE AS arrival_month, column_name,
       count(*) AS row_count, count(*) - count(number) - count(words) AS null_count,
       count(DISTINCT number) + count(DISTINCT words) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, max(length(words))::INT AS max_length
FROM cells
GROUP BY ALL
