-- Report 2.3 over the stored warehouse: cases with and without a procedure;
-- the premium is the Surgical row's rounded mean cost minus the Medical row's.
WITH g AS (
    SELECT f.has_procedure, COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS los_sum, COUNT(f.length_of_stay) AS los_n,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Home%') AS home
    FROM wh_encounter f JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY f.has_procedure
), m AS (
    SELECT *,
           CASE WHEN cost_n = 0 THEN NULL
                ELSE sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) END AS cost_q
    FROM g
)
SELECT CASE WHEN has_procedure THEN 'Surgical' ELSE 'Medical' END AS case_type,
       CAST(n AS BIGINT) AS total_cases,
       CAST(cost_q AS DOUBLE) / 100 AS avg_cost,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los,
       CAST((2 * CAST(home AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS home_discharge_rate,
       CAST(COALESCE(cost_q - LAG(cost_q) OVER (ORDER BY has_procedure NULLS LAST), 0) AS DOUBLE) / 100 AS surgical_cost_premium
FROM m
