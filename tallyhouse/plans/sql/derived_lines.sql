-- uses: align_measures
WITH presets AS (
    SELECT 'conventional' AS preset, sku_code, year, month,
           nsv AS "NSV", triple_nsv AS "3NSV", gross_profit AS "Gross Profit", st_contribution AS "ST Contribution"
    FROM align_measures
    UNION ALL
    SELECT 'as_written', sku_code, year, month,
           nsv, selling_cost - nsv AS flipped, logistics - cogs - flipped AS profit, ap_spend - profit
    FROM align_measures
)
SELECT preset, sku_code, year, month, line, amount
FROM presets UNPIVOT (amount FOR line IN ("NSV", "3NSV", "Gross Profit", "ST Contribution"))
