-- uses: line_totals
SELECT sku_code, year, month,
       concat_ws('|', if(gross_sales IS NULL, 'Gross sales', NULL), if(duties IS NULL, 'Duties', NULL),
                 if(discounts IS NULL, 'Discounts', NULL), if(selling_cost IS NULL, 'Selling Cost', NULL),
                 if(cogs IS NULL, 'COGS', NULL), if(logistics IS NULL, 'Logistics', NULL),
                 if(ap_spend IS NULL, 'A&P', NULL)) AS missing_lines,
       CASE WHEN gross_sales IS NULL OR duties IS NULL OR discounts IS NULL THEN 'NSV'
            WHEN selling_cost IS NULL THEN '3NSV'
            WHEN cogs IS NULL OR logistics IS NULL THEN 'Gross Profit'
            ELSE 'ST Contribution' END AS first_lost_line,
       gross_sales,
       coalesce(gross_sales, 0) - coalesce(duties, 0) - coalesce(discounts, 0) - coalesce(selling_cost, 0)
           - coalesce(cogs, 0) - coalesce(logistics, 0) - coalesce(ap_spend, 0) AS contribution_if_zero
FROM line_totals
WHERE missing_lines <> ''
