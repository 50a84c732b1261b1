-- Report 5.1 over the stored warehouse: the 15 DRG description and severity
-- groups (>= 100 complete rows) with the highest rounded share of 'Expired'
-- dispositions (case-sensitive), ties broken by the group labels.
WITH g AS (
    SELECT c.apr_drg_description AS diagnosis, c.severity_label, CAST(COUNT(*) AS HUGEINT) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Expired%') AS deaths
    FROM wh_encounter f
    JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY c.apr_drg_description, c.severity_label
    HAVING COUNT(*) >= 100
), m AS (
    SELECT *, (2 * deaths * 10000 + n) // (2 * n) AS mortality_q FROM g
)
SELECT diagnosis, severity_label, CAST(n AS BIGINT) AS total_cases,
       CAST(mortality_q AS DOUBLE) / 100 AS mortality_rate_pct,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost_per_case
FROM m
ORDER BY mortality_q DESC, diagnosis NULLS LAST, severity_label NULLS LAST
LIMIT 15
