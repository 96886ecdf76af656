-- uses: all_feeds, extract_ledger, dim_products
WITH orphans AS (
    SELECT source, 'sku_code' AS column_name, f.sku_code AS value, amount
    FROM (SELECT *, TRY_CAST(regexp_extract(sku_code, '[0-9]+') AS INT) AS sku FROM extract_ledger) f
    ANTI JOIN dim_products p ON p.sku_code = f.sku
    UNION ALL
    SELECT source, 'gl_code_sap', gl_code_sap, amount
    FROM all_feeds ANTI JOIN pl_structure USING (gl_code_sap) WHERE source <> 'Sales.xlsx'
    UNION ALL
    SELECT source, 'short_brand', short_brand, amount
    FROM all_feeds ANTI JOIN dim_products USING (short_brand) WHERE source = 'A&P by Brand.xlsx'
    UNION ALL
    SELECT source, 'month', month::VARCHAR, amount FROM all_feeds WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
)
SELECT source, column_name, value, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM orphans GROUP BY ALL
