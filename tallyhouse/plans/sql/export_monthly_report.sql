-- uses: data_mart
WITH entries AS (
    SELECT year, short_brand, sku_code, pl_structure_level_1 AS line, month, coalesce(amount, 0) AS amount
    FROM data_mart
)
SELECT year, short_brand, sku_code, line,
       sum(amount) FILTER (month = 1) AS m01, sum(amount) FILTER (month = 2) AS m02,
       sum(amount) FILTER (month = 3) AS m03, sum(amount) FILTER (month = 4) AS m04,
       sum(amount) FILTER (month = 5) AS m05, sum(amount) FILTER (month = 6) AS m06,
       sum(amount) FILTER (month = 7) AS m07, sum(amount) FILTER (month = 8) AS m08,
       sum(amount) FILTER (month = 9) AS m09, sum(amount) FILTER (month = 10) AS m10,
       sum(amount) FILTER (month = 11) AS m11, sum(amount) FILTER (month = 12) AS m12,
       sum(amount) FILTER (month IS NULL OR month NOT BETWEEN 1 AND 12) AS other_months,
       sum(amount) AS total
FROM entries
GROUP BY year, short_brand, sku_code, line
