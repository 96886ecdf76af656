-- uses: dim_products, sku_revisions
WITH states AS (
    SELECT sku_code, changed_at, short_brand, portfolio_type
    FROM sku_revisions
    WHERE sku_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_code, changed_at ORDER BY revision_id DESC) = 1
    UNION ALL
    SELECT sku_code, NULL, short_brand, brand_portfolio_type FROM dim_products
), changes AS (
    SELECT * FROM states
    WINDOW edits AS (PARTITION BY sku_code ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER edits = 1
         OR short_brand IS DISTINCT FROM lag(short_brand) OVER edits
         OR portfolio_type IS DISTINCT FROM lag(portfolio_type) OVER edits
)
SELECT sku_code, (row_number() OVER versions)::INT AS version_no, short_brand, portfolio_type AS brand_portfolio_type,
       changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY sku_code ORDER BY changed_at NULLS FIRST)
