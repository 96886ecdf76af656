-- uses: fact_table
SELECT *,
       CASE WHEN month BETWEEN 1 AND 6 THEN 1 WHEN month BETWEEN 7 AND 12 THEN 2 END AS half_year,
       CASE WHEN month BETWEEN 1 AND 12 THEN (month + 2) // 3 END AS quarter
FROM fact_table
