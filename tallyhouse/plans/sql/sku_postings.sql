-- uses: extract_ledger
SELECT * REPLACE (TRY_CAST(regexp_extract(sku_code, '[0-9]+') AS INT) AS sku_code) FROM extract_ledger
