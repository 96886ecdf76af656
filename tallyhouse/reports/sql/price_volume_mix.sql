-- uses: sku_sales, dim_products
WITH sold AS (
    SELECT sku_code, year, (month + 2) // 3 AS quarter, (coalesce(sum(amount), 0) * 100)::HUGEINT AS cents
    FROM sku_sales
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), shipped AS (
    SELECT TRY_CAST(regexp_extract(sku_code, '[0-9]+') AS INT) AS sku_code, year, (month + 2) // 3 AS quarter,
           sum(quantity) AS packs
    FROM sales_quantities
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
), quarters AS (
    FROM sold LEFT JOIN shipped USING (sku_code, year, quarter)
), pairs AS (
    SELECT coalesce(n.sku_code, p.sku_code) AS sku_code, coalesce(n.year, p.year + 1) AS year,
           coalesce(n.quarter, p.quarter) AS quarter, p.cents AS prior_cents, p.packs AS prior_packs, n.cents, n.packs,
           p.cents > 0 AND p.packs > 0 AND n.cents > 0 AND n.packs > 0 AS comparable
    FROM quarters n
    FULL JOIN quarters p ON n.sku_code IS NOT DISTINCT FROM p.sku_code AND n.year = p.year + 1 AND n.quarter = p.quarter
), brands AS (
    SELECT short_brand, year, quarter, coalesce(sum(prior_cents), 0) AS earlier, coalesce(sum(cents), 0) AS later,
           coalesce(sum(prior_cents) FILTER (comparable), 0) AS a,
           coalesce((2 * a * sum(packs) FILTER (comparable) + sum(prior_packs) FILTER (comparable))
               // (2 * sum(prior_packs) FILTER (comparable)), 0) AS b,
           coalesce(sum((2 * prior_cents * packs + prior_packs) // nullif(2 * prior_packs, 0)) FILTER (comparable), 0) AS c,
           coalesce(sum(cents) FILTER (comparable), 0) AS d,
           count(*) FILTER (comparable) AS comparable_skus
    FROM pairs LEFT JOIN dim_products USING (sku_code)
    WHERE year * 10 + quarter IN (SELECT year * 10 + quarter FROM sold)
      AND year * 10 + quarter IN (SELECT (year + 1) * 10 + quarter FROM sold)
    GROUP BY short_brand, year, quarter
)
SELECT short_brand, year, quarter::INT AS quarter, earlier::DECIMAL(36, 0) * 0.01 AS prior_sales,
       (b - a)::DECIMAL(36, 0) * 0.01 AS volume_effect, (c - b)::DECIMAL(36, 0) * 0.01 AS mix_effect,
       (d - c)::DECIMAL(36, 0) * 0.01 AS price_effect, (later - earlier - d + a)::DECIMAL(36, 0) * 0.01 AS other_effect,
       later::DECIMAL(36, 0) * 0.01 AS sales, comparable_skus
FROM brands
