-- Row count, then min, max and exact 2-place mean of the three money measures.
WITH s AS (
    SELECT COUNT(*) AS total_rows,
           MIN(total_charges) AS min_charges, MAX(total_charges) AS max_charges,
           SUM(CAST(total_charges * 100 AS HUGEINT)) AS ch_s, CAST(COUNT(total_charges) AS HUGEINT) AS ch_n,
           MIN(total_costs) AS min_costs, MAX(total_costs) AS max_costs,
           SUM(CAST(total_costs * 100 AS HUGEINT)) AS co_s, CAST(COUNT(total_costs) AS HUGEINT) AS co_n,
           MIN(cost_per_day) AS min_cost_per_day, MAX(cost_per_day) AS max_cost_per_day,
           SUM(CAST(cost_per_day * 100 AS HUGEINT)) AS cpd_s, CAST(COUNT(cost_per_day) AS HUGEINT) AS cpd_n
    FROM wh_encounter
)
SELECT CAST(total_rows AS BIGINT) AS total_rows,
       min_charges, max_charges,
       CASE WHEN ch_n = 0 THEN NULL ELSE CAST(sign(ch_s) * ((2 * abs(ch_s) + ch_n) // (2 * ch_n)) AS DOUBLE) / 100 END AS avg_charges,
       min_costs, max_costs,
       CASE WHEN co_n = 0 THEN NULL ELSE CAST(sign(co_s) * ((2 * abs(co_s) + co_n) // (2 * co_n)) AS DOUBLE) / 100 END AS avg_costs,
       min_cost_per_day, max_cost_per_day,
       CASE WHEN cpd_n = 0 THEN NULL ELSE CAST(sign(cpd_s) * ((2 * abs(cpd_s) + cpd_n) // (2 * cpd_n)) AS DOUBLE) / 100 END AS avg_cost_per_day
FROM s
