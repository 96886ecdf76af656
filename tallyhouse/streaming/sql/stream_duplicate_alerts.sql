-- uses: sku_sales
SELECT sku_code, year, month, amount, later.delivery_id, later.arrived_at,
       first(earlier.delivery_id ORDER BY earlier.arrived_at DESC, earlier.delivery_id) AS earlier_delivery_id
FROM sku_sales later JOIN sku_sales earlier USING (sku_code, year, month, amount)
WHERE earlier.delivery_id <> later.delivery_id
  AND earlier.arrived_at < later.arrived_at AND earlier.arrived_at >= later.arrived_at - INTERVAL 168 HOUR
GROUP BY sku_code, year, month, amount, later.delivery_id, later.arrived_at
