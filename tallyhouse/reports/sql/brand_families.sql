-- uses: sku_products, sku_revisions
WITH RECURSIVE pairs AS (
    SELECT DISTINCT sku_code, short_brand
    FROM (FROM sku_products UNION ALL BY NAME FROM sku_revisions)
    WHERE sku_code IS NOT NULL AND short_brand IS NOT NULL
), links AS (
    SELECT DISTINCT a.short_brand AS here, b.short_brand AS there FROM pairs a JOIN pairs b USING (sku_code)
), reach (brand, relative) AS (
    SELECT here, there FROM links
    UNION
    SELECT brand, there FROM reach JOIN links ON here = relative
)
SELECT brand AS short_brand, min(relative) AS family,
       count(DISTINCT relative) AS family_brands, count(DISTINCT sku_code) AS family_skus
FROM reach JOIN pairs ON pairs.short_brand = relative
GROUP BY brand
