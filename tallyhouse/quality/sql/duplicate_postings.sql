-- uses: sku_postings
SELECT source, gl_code_sap, sku_code, year, month, amount,
       count(*) AS copies, count(DISTINCT delivery_id) AS deliveries, min(arrived_at) AS first_arrived_at,
       sum(amount) - amount AS excess_amount
FROM sku_postings
WHERE sku_code IS NOT NULL AND amount <> 0
GROUP BY source, gl_code_sap, sku_code, year, month, amount
HAVING copies > 1
