-- uses: all_feeds
WITH lags AS (
    SELECT source, year, month, date_diff('month', make_date(year, month, 1), arrived_at::DATE)::INT AS lag_months,
           count(*) AS row_count, coalesce(sum(amount), 0) AS amount
    FROM all_feeds
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY source, year, month ORDER BY lag_months) AS cumulative_amount,
       cumulative_amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY source, year, month), 0)::DOUBLE AS completion
FROM lags
