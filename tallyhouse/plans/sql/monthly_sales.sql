-- uses: sku_sales
SELECT sku_code, year, month, year * 12 + month - 1 AS period, coalesce(sum(amount), 0) AS amount
FROM sku_sales
WHERE sku_code IS NOT NULL AND year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
GROUP BY sku_code, year, month
