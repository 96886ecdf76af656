-- uses: monthly_brand_sales
WITH centres AS (
    SELECT short_brand, unnest(generate_series(min(period) + 6, max(period) - 6)) AS centre
    FROM monthly_brand_sales
    GROUP BY short_brand
), trends AS (
    SELECT short_brand, centre, sum(if(period = centre, amount, 0)) AS sales,
           sum(if(abs(period - centre) = 6, 0.5, 1) * amount)::DOUBLE / 12 AS trend
    FROM centres JOIN monthly_brand_sales USING (short_brand)
    WHERE abs(period - centre) <= 6
    GROUP BY short_brand, centre
)
SELECT short_brand, (centre % 12 + 1)::INT AS month, count(*)::INT AS ratios, avg(sales / trend) AS seasonal_index
FROM trends
WHERE trend > 0
GROUP BY ALL
