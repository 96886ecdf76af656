-- uses: product_versions
SELECT sku_code, version_no, short_brand, brand_portfolio_type,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS st_date_portfolio,
       coalesce(strftime(valid_to, '%Y-%m-%d %H:%M:%S'), '9999-01-01 01:01:24') AS end_date_portfolio
FROM product_versions
