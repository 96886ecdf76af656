-- uses: extract_ledger
SELECT * FROM extract_ledger
UNION ALL BY NAME
SELECT *, 'A&P by Brand.xlsx' AS source FROM brand_spend_feed
