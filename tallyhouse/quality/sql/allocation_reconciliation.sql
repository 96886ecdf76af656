-- uses: brand_allocations, unallocated_spend
WITH parts AS (
    SELECT short_brand, year, month, amount, 'booked' AS part FROM brand_spend_feed
    UNION ALL SELECT short_brand, year, month, amount, 'allocated' FROM brand_allocations
    UNION ALL SELECT short_brand, year, month, amount, 'unallocated' FROM unallocated_spend
)
SELECT short_brand, year, month,
       count(*) FILTER (part = 'booked') AS spend_rows,
       count(*) FILTER (part = 'allocated') AS allocated_rows,
       coalesce(sum(amount) FILTER (part = 'booked'), 0) AS spend,
       coalesce(sum(amount) FILTER (part = 'allocated'), 0) AS allocated,
       coalesce(sum(amount) FILTER (part = 'unallocated'), 0) AS unallocated,
       spend - allocated - unallocated AS rounding
FROM parts
GROUP BY short_brand, year, month
