-- uses: ods_ledger, derived_lines, dim_accounts
SELECT * FROM ods_ledger
UNION ALL
SELECT if(line = 'NSV', '1', gl_code_sap), TRY_CAST(amount AS DECIMAL(18, 2)), year, month, sku_code, NULL
FROM derived_lines LEFT JOIN dim_accounts ON first_of_line AND pl_structure_level_1 = line
WHERE preset = 'conventional'
