-- uses: brand_pnl_statement
WITH named AS (
    SELECT ['Duties', 'Discounts', 'Selling Cost', 'COGS', 'Logistics', 'A&P'] AS costs,
           costs || ['Gross sales', 'NSV', '3NSV', 'Gross Profit', 'ST Contribution'] AS lines
), actuals AS (
    SELECT short_brand, year, month, unnest(lines) AS line,
           unnest([duties, discounts, selling_cost, cogs, logistics, ap_spend,
                   gross_sales, nsv, triple_nsv, gross_profit, st_contribution]) AS actual
    FROM brand_pnl_statement, named
), planned AS (
    SELECT short_brand, year, month, line, sum(coalesce(amount, 0)) AS budget
    FROM brand_budget, named
    WHERE list_contains(lines, line)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(a.short_brand, p.short_brand) AS short_brand, coalesce(a.year, p.year) AS year,
           coalesce(a.month, p.month) AS month, coalesce(a.line, p.line) AS line, actual, budget,
           coalesce(actual, 0) - coalesce(budget, 0) AS variance
    FROM actuals a
    FULL JOIN planned p
      ON a.short_brand IS NOT DISTINCT FROM p.short_brand AND a.year = p.year AND a.month = p.month AND a.line = p.line
)
SELECT compared.*, variance::DOUBLE / nullif(abs(budget), 0)::DOUBLE AS variance_ratio,
       if(list_contains(costs, line), variance < 0, variance > 0) AS favourable,
       sum(variance) OVER (PARTITION BY short_brand, line, year ORDER BY month) AS variance_to_date
FROM compared, named
WHERE coalesce(actual, budget) IS NOT NULL AND year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
