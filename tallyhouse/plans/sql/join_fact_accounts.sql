-- uses: fact_table, dim_accounts
SELECT fact_table.*, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3
FROM fact_table LEFT JOIN dim_accounts USING (gl_code_sap)
