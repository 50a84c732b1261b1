-- Encounters above their group's third quartile plus three quartile ranges.
WITH cases AS (
    SELECT f.encounter_id, c.apr_drg_code, c.severity_label, f.total_costs
    FROM wh_encounter f JOIN wh_clinical c USING (clinical_id)
    WHERE f.has_complete_data AND f.total_costs IS NOT NULL
),
quartiles AS (
    SELECT apr_drg_code, severity_label, quantile_cont(total_costs::DOUBLE, [0.25, 0.5, 0.75]) AS q
    FROM cases GROUP BY ALL HAVING COUNT(*) >= 100
)
SELECT encounter_id, apr_drg_code, severity_label, total_costs, q[2] AS median_cost, 4 * q[3] - 3 * q[1] AS cost_limit
FROM cases JOIN quartiles USING (apr_drg_code, severity_label)
WHERE total_costs > 4 * q[3] - 3 * q[1]
