-- uses: sku_postings
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, gl_code_sap, sku_code, year, month, amount ORDER BY arrived_at, delivery_id) AS pair_no
    FROM sku_postings
)
SELECT p.source, p.gl_code_sap, p.sku_code, p.year, p.month, p.amount, p.pair_no,
       p.delivery_id AS positive_delivery_id, n.delivery_id AS negative_delivery_id,
       (n.arrived_at::DATE - p.arrived_at::DATE)::INT AS days_apart
FROM numbered p
JOIN numbered n
  ON p.source = n.source AND p.sku_code = n.sku_code AND p.amount = -n.amount AND p.pair_no = n.pair_no
 AND p.gl_code_sap IS NOT DISTINCT FROM n.gl_code_sap
 AND p.year IS NOT DISTINCT FROM n.year AND p.month IS NOT DISTINCT FROM n.month
WHERE p.amount > 0
