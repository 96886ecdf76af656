-- uses: extract_ledger
WITH accumulated AS (
    SELECT *, sum(abs(amount)) OVER (
        PARTITION BY source
        ORDER BY delivery_id, year NULLS FIRST, month NULLS FIRST, gl_code_sap NULLS FIRST, sku_code NULLS FIRST, amount
        ROWS UNBOUNDED PRECEDING) AS running_total
    FROM extract_ledger
    WHERE amount IS NOT NULL
)
SELECT source, running_total, delivery_id, year, month, gl_code_sap, sku_code, amount,
       (((running_total + 37500) * 100)::HUGEINT // 5000000
        - ((running_total - abs(amount) + 37500) * 100)::HUGEINT // 5000000)::BIGINT AS hits
FROM accumulated
WHERE hits > 0
