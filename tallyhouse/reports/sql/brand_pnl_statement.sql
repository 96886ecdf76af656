-- uses: align_measures, dim_products
SELECT short_brand, year, month,
       sum(gross_sales) AS gross_sales, sum(duties) AS duties, sum(discounts) AS discounts, sum(nsv) AS nsv,
       sum(selling_cost) AS selling_cost, sum(triple_nsv) AS triple_nsv,
       sum(cogs) AS cogs, sum(logistics) AS logistics, sum(gross_profit) AS gross_profit,
       sum(ap_spend) AS ap_spend, sum(st_contribution) AS st_contribution,
       count(*) AS skus, count(st_contribution) AS complete_skus,
       sum(gross_profit)::DOUBLE / nullif(sum(nsv) FILTER (gross_profit IS NOT NULL), 0)::DOUBLE AS gross_margin,
       sum(st_contribution)::DOUBLE
           / nullif(sum(nsv) FILTER (st_contribution IS NOT NULL), 0)::DOUBLE AS contribution_margin
FROM align_measures LEFT JOIN dim_products USING (sku_code)
GROUP BY short_brand, year, month
