-- uses: sku_sales, product_versions
WITH sold AS (
    SELECT *, make_date(year, month, 1)::TIMESTAMP AS instant
    FROM sku_sales
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
)
SELECT year, month, past.brand_portfolio_type AS portfolio_then, present.brand_portfolio_type AS portfolio_now,
       count(*) AS sales_rows, count(DISTINCT sold.sku_code) AS skus, coalesce(sum(amount), 0) AS amount
FROM sold
LEFT JOIN product_versions past
       ON past.sku_code = sold.sku_code
      AND coalesce(past.valid_from, '-infinity') <= instant AND instant < coalesce(past.valid_to, 'infinity')
LEFT JOIN product_versions present ON present.sku_code = sold.sku_code AND present.valid_to IS NULL
GROUP BY ALL
