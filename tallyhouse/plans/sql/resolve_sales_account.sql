-- uses: normalize_sku, dim_accounts
SELECT CASE WHEN gl_code_sap = 'Sales code'
            THEN (SELECT gl_code_sap FROM dim_accounts WHERE first_of_line AND pl_structure_level_1 = 'Gross sales')
            ELSE gl_code_sap END AS gl_code_sap,
       amount, year, month, sku_code, source
FROM normalize_sku
