-- uses: sku_postings, dim_accounts
WITH first_arrivals AS (
    SELECT sku_code, year, month, if(source = 'Sales.xlsx', 'Gross sales', pl_structure_level_1) AS line,
           ['Gross sales', 'Duties', 'Discounts', 'Selling Cost', 'COGS', 'Logistics'] AS needed,
           min(arrived_at) AS arrived_at
    FROM sku_postings LEFT JOIN dim_accounts USING (gl_code_sap)
    WHERE sku_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT sku_code, year, month, needed, list(line) AS present, min(arrived_at) AS earliest, max(arrived_at) AS latest
    FROM first_arrivals
    WHERE list_contains(needed, line)
    GROUP BY ALL
)
SELECT sku_code, year, month, earliest AS first_arrived_at,
       coalesce(array_to_string([line FOR line IN needed IF NOT list_contains(present, line)], '|'), '') AS waiting_for,
       CASE WHEN len(present) = 6 THEN latest END AS ready_at
FROM months
