-- uses: all_feeds
WITH deliveries AS (
    SELECT source, delivery_id, min(arrived_at) AS arrived_at, count(*) AS row_count, coalesce(sum(amount), 0) AS total,
           list_sort(list((gl_code_sap, amount, year, month, sku_code, short_brand))) AS content
    FROM all_feeds
    GROUP BY source, delivery_id
)
SELECT source, delivery_id,
       first(delivery_id) OVER (PARTITION BY source, content ORDER BY arrived_at, delivery_id) AS original_delivery_id,
       row_count, total AS amount
FROM deliveries
QUALIFY original_delivery_id <> delivery_id
