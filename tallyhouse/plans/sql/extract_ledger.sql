SELECT 'Sales code' AS gl_code_sap, amount, year, month, sku_code, 'Sales.xlsx' AS source, delivery_id, arrived_at
FROM sales_feed
UNION ALL
SELECT gl_code_sap, amount, year, month, sku_code, 'COGS.xlsx', delivery_id, arrived_at
FROM cogs_feed
UNION ALL
SELECT gl_code_sap, amount, year, month, sku_code, 'Duties & Discounts.xlsx', delivery_id, arrived_at
FROM duties_discounts_feed
UNION ALL
SELECT gl_code_sap, amount, year, month, sku_code, 'Logistics.xlsx', delivery_id, arrived_at
FROM logistics_feed
UNION ALL
SELECT gl_code_sap, amount, year, month, sku_code, 'Selling Costs.xlsx', delivery_id, arrived_at
FROM selling_costs_feed
