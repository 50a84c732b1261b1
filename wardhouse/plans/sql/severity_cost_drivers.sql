-- The cost gap of severe cases by DRG, split into stay and daily cost.
WITH cases AS (
    SELECT c.apr_drg_code, c.severity_label, COUNT(*) AS n, SUM(length_of_stay)::DOUBLE AS days, SUM(total_costs)::DOUBLE AS costs
    FROM wh_encounter f JOIN wh_clinical c USING (clinical_id)
    WHERE f.has_complete_data AND length_of_stay > 0 AND total_costs IS NOT NULL
    GROUP BY ALL HAVING COUNT(*) >= 100
)
SELECT h.apr_drg_code, h.n AS high_cases, l.n AS low_cases, h.costs / h.n - l.costs / l.n AS cost_gap,
       (h.days / h.n - l.days / l.n) * (h.costs / h.days + l.costs / l.days) / 2 AS stay_effect,
       (h.costs / h.days - l.costs / l.days) * (h.days / h.n + l.days / l.n) / 2 AS daily_cost_effect
FROM cases h JOIN cases l ON h.apr_drg_code = l.apr_drg_code
WHERE h.severity_label = 'High Severity' AND l.severity_label = 'Low-Moderate Severity'
