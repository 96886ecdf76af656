-- uses: data_mart
WITH nodes AS (
    SELECT short_brand, year, depth::INT AS depth,
           [pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, gl_code_sap][:depth] AS node,
           count(*) AS row_count, coalesce(sum(amount), 0) AS amount
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM data_mart)
    GROUP BY ALL
)
SELECT short_brand, year, depth, node[1] AS pl_structure_level_1, node[2] AS pl_structure_level_2,
       node[3] AS pl_structure_level_3, node[4] AS gl_code_sap, row_count, amount,
       CASE WHEN depth > 1 THEN amount::DOUBLE
            / nullif(sum(amount) OVER (PARTITION BY short_brand, year, node[:depth - 1]), 0)::DOUBLE
       END AS share_of_parent
FROM nodes
