-- uses: line_totals
SELECT sku_code, year, month,
       gross_sales, duties, discounts, gross_sales - duties - discounts AS nsv,
       selling_cost, nsv - selling_cost AS triple_nsv,
       cogs, logistics, triple_nsv - cogs - logistics AS gross_profit,
       ap_spend, gross_profit - ap_spend AS st_contribution
FROM line_totals
