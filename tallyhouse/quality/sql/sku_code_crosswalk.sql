-- uses: extract_ledger, dim_products
WITH spelt AS (
    SELECT sku_code AS raw_sku_code, TRY_CAST(regexp_extract(sku_code, '[0-9]+') AS INT) AS sku,
           count(source) AS ledger_rows
    FROM (SELECT sku_code, source FROM extract_ledger UNION ALL SELECT sku_code, NULL FROM product_master)
    GROUP BY ALL
)
SELECT raw_sku_code, sku AS sku_code, ledger_rows,
       EXISTS (FROM dim_products p WHERE p.sku_code = sku) AS known,
       nullif(count(sku) OVER (PARTITION BY sku), 0) AS spellings
FROM spelt
