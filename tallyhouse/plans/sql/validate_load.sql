-- uses: sku_products, dim_accounts
WITH too_long (table_name, column_name, violations) AS (
    SELECT 'sales_feed', 'sku_code', count(*) FROM sales_feed WHERE length(sku_code) > 255
    UNION ALL SELECT 'cogs_feed', 'gl_code_sap', count(*)
        FROM cogs_feed WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'cogs_feed', 'sku_code', count(*)
        FROM cogs_feed WHERE length(sku_code) > 255
    UNION ALL SELECT 'duties_discounts_feed', 'gl_code_sap', count(*)
        FROM duties_discounts_feed WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'duties_discounts_feed', 'sku_code', count(*)
        FROM duties_discounts_feed WHERE length(sku_code) > 255
    UNION ALL SELECT 'logistics_feed', 'gl_code_sap', count(*)
        FROM logistics_feed WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'logistics_feed', 'sku_code', count(*)
        FROM logistics_feed WHERE length(sku_code) > 255
    UNION ALL SELECT 'selling_costs_feed', 'gl_code_sap', count(*)
        FROM selling_costs_feed WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'selling_costs_feed', 'sku_code', count(*)
        FROM selling_costs_feed WHERE length(sku_code) > 255
    UNION ALL SELECT 'brand_spend_feed', 'gl_code_sap', count(*)
        FROM brand_spend_feed WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'brand_spend_feed', 'short_brand', count(*)
        FROM brand_spend_feed WHERE length(short_brand) > 255
    UNION ALL SELECT 'product_master', 'sku_code', count(*)
        FROM product_master WHERE length(sku_code) > 255
    UNION ALL SELECT 'product_master', 'short_brand', count(*)
        FROM product_master WHERE length(short_brand) > 255
    UNION ALL SELECT 'product_master', 'portfolio_type', count(*)
        FROM product_master WHERE length(portfolio_type) > 255
    UNION ALL SELECT 'pl_structure', 'gl_code_sap', count(*)
        FROM pl_structure WHERE length(gl_code_sap) > 255
    UNION ALL SELECT 'pl_structure', 'pl_structure_level_1', count(*)
        FROM pl_structure WHERE length(pl_structure_level_1) > 255
    UNION ALL SELECT 'pl_structure', 'pl_structure_level_2', count(*)
        FROM pl_structure WHERE length(pl_structure_level_2) > 255
    UNION ALL SELECT 'pl_structure', 'pl_structure_level_3', count(*)
        FROM pl_structure WHERE length(pl_structure_level_3) > 255
), checks AS (
    SELECT table_name, column_name, 'max_length' AS check_name, violations FROM too_long
    UNION ALL
    SELECT 'product_master', 'sku_code', 'not_null', count(*) - count(sku_code) FROM sku_products
    UNION ALL
    SELECT 'product_master', 'sku_code', 'unique', count(sku_code) - count(DISTINCT sku_code) FROM sku_products
    UNION ALL
    SELECT 'pl_structure', 'gl_code_sap', 'unique', count(gl_code_sap) - count(DISTINCT gl_code_sap) FROM pl_structure
    UNION ALL
    SELECT 'pl_structure', 'pl_structure_level_1', 'has_lines', 4 - count(*)
    FROM dim_accounts
    WHERE first_of_line AND pl_structure_level_1 IN ('Gross sales', '3NSV', 'Gross Profit', 'ST Contribution')
)
SELECT *, max(violations) OVER () = 0 AS load_allowed FROM checks
