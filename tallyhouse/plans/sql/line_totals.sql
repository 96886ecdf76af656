-- uses: classify_ledger
WITH per_line AS (
    SELECT sku_code, year, month, line, coalesce(sum(amount), 0) AS amount
    FROM classify_ledger
    WHERE sku_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT sku_code, year, month, sales.amount AS gross_sales, duty.amount AS duties, discount.amount AS discounts,
       selling.amount AS selling_cost, goods.amount AS cogs, freight.amount AS logistics, spend.amount AS ap_spend
FROM (FROM per_line WHERE line = 'Gross sales') sales
FULL JOIN (FROM per_line WHERE line = 'Duties') duty USING (sku_code, year, month)
FULL JOIN (FROM per_line WHERE line = 'Discounts') discount USING (sku_code, year, month)
FULL JOIN (FROM per_line WHERE line = 'Selling Cost') selling USING (sku_code, year, month)
FULL JOIN (FROM per_line WHERE line = 'COGS') goods USING (sku_code, year, month)
FULL JOIN (FROM per_line WHERE line = 'Logistics') freight USING (sku_code, year, month)
FULL JOIN (FROM per_line WHERE line = 'A&P') spend USING (sku_code, year, month)
