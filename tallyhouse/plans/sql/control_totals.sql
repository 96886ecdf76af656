-- uses: extract_ledger, dim_accounts, dim_products, ods_ledger, fact_table, data_mart
SELECT 'staging.stg_data' AS table_name, count(*) AS row_count, sum(amount) AS amount_total FROM extract_ledger
UNION ALL SELECT 'staging.stg_ap_brand', count(*), sum(amount) FROM brand_spend_feed
UNION ALL SELECT 'staging.pl_struct', count(*), NULL FROM pl_structure
UNION ALL SELECT 'staging.prod', count(*), NULL FROM product_master
UNION ALL SELECT 'ods.pl_struct', count(*), NULL FROM dim_accounts
UNION ALL SELECT 'ods.prod', count(*), NULL FROM dim_products
UNION ALL SELECT 'ods.ods_data', count(*), sum(amount) FROM ods_ledger
UNION ALL SELECT 'dds.dim_pl', count(*), NULL FROM dim_accounts
UNION ALL SELECT 'dds.dim_prods', count(*), NULL FROM dim_products
UNION ALL SELECT 'dds.dim_calendar', 12, NULL
UNION ALL SELECT 'dds.fact_tbl', count(*), sum(amount) FROM fact_table
UNION ALL SELECT 'data_mart.data_mart', count(*), sum(amount) FROM data_mart
