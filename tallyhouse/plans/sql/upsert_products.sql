-- uses: dim_products, sku_revisions
WITH latest AS (
    SELECT * FROM sku_revisions
    WHERE sku_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_code ORDER BY changed_at DESC, revision_id DESC) = 1
)
SELECT sku_code,
       if(revision_id IS NULL, p.short_brand, r.short_brand) AS short_brand,
       if(revision_id IS NULL, p.brand_portfolio_type, r.portfolio_type) AS brand_portfolio_type,
       revision_id,
       CASE WHEN p.sku_code IS NULL THEN 'inserted'
            WHEN revision_id IS NULL THEN 'unchanged'
            WHEN p.short_brand IS DISTINCT FROM r.short_brand THEN 'updated'
            WHEN p.brand_portfolio_type IS DISTINCT FROM r.portfolio_type THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM dim_products p FULL JOIN latest r USING (sku_code)
