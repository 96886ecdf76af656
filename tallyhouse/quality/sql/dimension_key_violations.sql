WITH keyed AS (
    SELECT 'product_master' AS table_name, row_no, sku_code AS raw_key,
           TRY_CAST(regexp_extract(sku_code, '[0-9]+') AS INT)::VARCHAR AS dimension_key,
           [short_brand, portfolio_type] AS attributes
    FROM product_master
    UNION ALL
    SELECT 'pl_structure', row_no, gl_code_sap,
           gl_code_sap, [pl_structure_level_1, pl_structure_level_2, pl_structure_level_3]
    FROM pl_structure
)
SELECT table_name, row_no, raw_key,
       CASE WHEN dimension_key IS NULL THEN 'null_key'
            WHEN attributes IS NOT DISTINCT FROM first(attributes) OVER same_key THEN 'repeat'
            ELSE 'conflict' END AS reason,
       CASE WHEN dimension_key IS NOT NULL THEN first(row_no) OVER same_key END AS kept_row_no
FROM keyed
WINDOW same_key AS (PARTITION BY table_name, dimension_key ORDER BY row_no)
QUALIFY kept_row_no IS DISTINCT FROM row_no
