WITH kept AS (
    SELECT * FROM pl_structure
    WHERE gl_code_sap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gl_code_sap ORDER BY row_no) = 1
)
SELECT gl_code_sap, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, row_no,
       pl_structure_level_1 IS NOT NULL
           AND row_no = min(row_no) OVER (PARTITION BY pl_structure_level_1) AS first_of_line
FROM kept
