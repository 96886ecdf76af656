WITH booked AS (
    SELECT short_brand, year * 12 + month - 1 AS period, coalesce(sum(amount), 0) AS amount
    FROM brand_spend_feed
    WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), months AS (
    SELECT short_brand, unnest(generate_series(min(period), max(period))) AS this FROM booked GROUP BY short_brand
)
SELECT short_brand, (this // 12)::INT AS year, (this % 12 + 1)::INT AS month,
       sum(if(period = this, amount, 0)) AS spend, sum(amount::DOUBLE * pow(0.5, this - period)) AS pressure
FROM months JOIN booked USING (short_brand)
WHERE period <= this
GROUP BY short_brand, this
