-- uses: ods_ledger, dim_accounts, dim_products
SELECT source, year, month,
       CASE WHEN l.sku_code IS NULL OR year IS NULL OR month IS NULL THEN 'missing_key'
            WHEN a.gl_code_sap IS NULL THEN 'unknown_account'
            WHEN coalesce(pl_structure_level_1, '') NOT IN
                 ('Gross sales', 'Duties', 'Discounts', 'Selling Cost', 'COGS', 'Logistics', 'A&P') THEN 'other_line'
            WHEN p.sku_code IS NULL THEN 'counted_unknown_sku'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM ods_ledger l LEFT JOIN dim_accounts a USING (gl_code_sap) LEFT JOIN dim_products p USING (sku_code)
GROUP BY ALL
