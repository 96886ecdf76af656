-- uses: ods_ledger, dim_accounts
SELECT ods_ledger.*, pl_structure_level_1 AS line FROM ods_ledger LEFT JOIN dim_accounts USING (gl_code_sap)
