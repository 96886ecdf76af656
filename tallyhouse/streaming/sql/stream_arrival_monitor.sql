-- uses: all_feeds
WITH windowed AS (
    SELECT *, (arrived_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start,
           CASE WHEN year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
                THEN make_date(year, month, 15) + INTERVAL 1 MONTH END AS closed_at
    FROM all_feeds
)
SELECT source, window_start, count(*) AS row_count,
       count(*) FILTER (amount IS NULL OR closed_at IS NULL) AS bad_rows,
       count(*) FILTER (arrived_at >= closed_at) AS late_rows, coalesce(sum(amount), 0) AS amount
FROM windowed
GROUP BY source, window_start
