-- Fact rows against distinct (hospital, patient, clinical, admission) ids,
-- counting only combinations without a NULL id.
SELECT CAST(COUNT(*) AS BIGINT) AS total_fact_rows,
       CAST(COUNT(DISTINCT (hospital_id, patient_id, clinical_id, admission_id))
            FILTER (WHERE hospital_id IS NOT NULL AND patient_id IS NOT NULL
                          AND clinical_id IS NOT NULL AND admission_id IS NOT NULL) AS BIGINT) AS unique_encounters
FROM wh_encounter
