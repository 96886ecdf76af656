-- uses: derived_lines
WITH months AS (
    SELECT *, year * 12 + month AS period
    FROM derived_lines
    WHERE preset = 'conventional' AND year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
)
SELECT m.sku_code, m.line, m.year, m.month, m.amount,
       sum(earlier.amount) FILTER (earlier.year = m.year) AS year_to_date,
       sum(earlier.amount) AS trailing_12, count(*)::INT AS trailing_months
FROM months m JOIN months earlier USING (sku_code, line)
WHERE m.period - earlier.period BETWEEN 0 AND 11
GROUP BY m.sku_code, m.line, m.year, m.month, m.amount
