-- Report 4.3 over the stored warehouse: volume, share, cost and
-- home-discharge rate (case-sensitive 'Home') by type of admission.
WITH g AS (
    SELECT a.type_of_admission, CAST(COUNT(*) AS HUGEINT) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Home%') AS home
    FROM wh_encounter f JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY a.type_of_admission
), t AS (
    SELECT *, CAST(SUM(n) OVER () AS HUGEINT) AS all_n FROM g
)
SELECT type_of_admission, CAST(n AS BIGINT) AS total_cases,
       CAST((2 * n * 1000 + all_n) // (2 * all_n) AS DOUBLE) / 10 AS pct_of_admissions,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost,
       CAST((2 * home * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS home_discharge_rate_pct
FROM t
