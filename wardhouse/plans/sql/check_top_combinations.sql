-- The 5 most frequent facility, age group and DRG description combinations
-- among fact rows whose hospital, patient and clinical ids match, with the
-- exact 2-place mean cost; ties at the cut broken by the labels.
WITH g AS (
    SELECT h.facility_name, pt.age_group, c.apr_drg_description, COUNT(*) AS encounter_count,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, CAST(COUNT(f.total_costs) AS HUGEINT) AS cost_n
    FROM wh_encounter f
    JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    JOIN wh_patient pt ON f.patient_id = pt.patient_id
    JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    GROUP BY h.facility_name, pt.age_group, c.apr_drg_description
)
SELECT facility_name, age_group, apr_drg_description, CAST(encounter_count AS BIGINT) AS encounter_count,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost
FROM g
ORDER BY encounter_count DESC, facility_name NULLS LAST, age_group NULLS LAST, apr_drg_description NULLS LAST
LIMIT 5
