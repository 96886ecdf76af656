-- uses: align_measures, dim_products
WITH complete AS (
    FROM align_measures LEFT JOIN dim_products USING (sku_code) WHERE st_contribution IS NOT NULL
), sides AS (
    SELECT *, year::BIGINT AS bridge_year, 1 AS side FROM complete
    UNION ALL
    SELECT *, year::BIGINT + 1, -1 FROM complete
), classed AS (
    SELECT *, min(side) OVER same_sku + max(side) OVER same_sku AS presence
    FROM sides
    WINDOW same_sku AS (PARTITION BY sku_code, bridge_year), same_year AS (PARTITION BY bridge_year)
    QUALIFY min(side) OVER same_year < max(side) OVER same_year
)
SELECT short_brand, bridge_year::INT AS year,
       sum(if(side = -1, st_contribution, 0)) AS prior_contribution,
       sum(if(presence = 2, st_contribution, 0)) AS new_skus_effect,
       sum(if(presence = -2, -st_contribution, 0)) AS lost_skus_effect,
       sum(if(presence = 0, side * gross_sales, 0)) AS sales_effect,
       sum(if(presence = 0, -side * duties, 0)) AS duties_effect,
       sum(if(presence = 0, -side * discounts, 0)) AS discounts_effect,
       sum(if(presence = 0, -side * selling_cost, 0)) AS selling_cost_effect,
       sum(if(presence = 0, -side * cogs, 0)) AS cogs_effect,
       sum(if(presence = 0, -side * logistics, 0)) AS logistics_effect,
       sum(if(presence = 0, -side * ap_spend, 0)) AS ap_spend_effect,
       sum(if(side = 1, st_contribution, 0)) AS contribution
FROM classed
GROUP BY short_brand, bridge_year
