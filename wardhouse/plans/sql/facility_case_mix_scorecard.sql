-- Observed against expected deaths, stays and costs, row by row.
WITH cases AS (
    SELECT h.facility_name, c.apr_drg_code, c.severity_label, f.length_of_stay::DOUBLE AS stay, f.total_costs::DOUBLE AS cost,
           COALESCE(contains(a.patient_disposition, 'Expired'), FALSE)::INT AS death
    FROM wh_encounter f
    JOIN wh_hospital h USING (hospital_id) JOIN wh_clinical c USING (clinical_id) JOIN wh_admission a USING (admission_id)
    WHERE f.has_complete_data
),
norms AS (
    SELECT *, AVG(death) OVER t AS e_death,
           CASE WHEN stay IS NOT NULL THEN AVG(stay) OVER t END AS e_stay,
           CASE WHEN cost IS NOT NULL THEN AVG(cost) OVER t END AS e_cost
    FROM cases WINDOW t AS (PARTITION BY apr_drg_code, severity_label)
)
SELECT facility_name, COUNT(*) AS total_cases, CAST(SUM(death) AS BIGINT) AS observed_deaths, SUM(e_death) AS expected_deaths,
       SUM(death) / NULLIF(SUM(e_death), 0) AS mortality_ratio, SUM(stay) / NULLIF(SUM(e_stay), 0) AS los_ratio,
       SUM(cost) / NULLIF(SUM(e_cost), 0) AS cost_ratio
FROM norms GROUP BY facility_name HAVING COUNT(*) >= 1000
