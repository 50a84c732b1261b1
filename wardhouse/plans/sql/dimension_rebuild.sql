-- Business keys of the rebuilt dimensions: those of the export, and those that stored fact rows need besides.
WITH used_hospital AS (
    SELECT s.hospital_key AS business_key, COUNT(*) AS fact_rows
    FROM wh_encounter f JOIN wh_hospital s USING (hospital_id) GROUP BY ALL
),
used_patient AS (
    SELECT s.patient_key AS business_key, COUNT(*) AS fact_rows
    FROM wh_encounter f JOIN wh_patient s USING (patient_id) GROUP BY ALL
),
used_clinical AS (
    SELECT s.clinical_key AS business_key, COUNT(*) AS fact_rows
    FROM wh_encounter f JOIN wh_clinical s USING (clinical_id) GROUP BY ALL
),
used_payment AS (
    SELECT s.payment_key AS business_key, COUNT(*) AS fact_rows
    FROM wh_encounter f JOIN wh_payment s USING (payment_id) GROUP BY ALL
),
used_admission AS (
    SELECT s.admission_key AS business_key, COUNT(*) AS fact_rows
    FROM wh_encounter f JOIN wh_admission s USING (admission_id) GROUP BY ALL
)
-- The tables built from the export follow.
SELECT 'dim_hospital' AS table_name, business_key, n.hospital_key IS NOT NULL AS in_export,
       COALESCE(u.fact_rows, 0) AS fact_rows
FROM used_hospital u FULL JOIN (SELECT hospital_key, hospital_key AS business_key FROM wh_hospital) n USING (business_key)
UNION ALL
SELECT 'dim_patient' AS table_name, business_key, n.patient_key IS NOT NULL AS in_export,
       COALESCE(u.fact_rows, 0) AS fact_rows
FROM used_patient u FULL JOIN (SELECT patient_key, patient_key AS business_key FROM wh_patient) n USING (business_key)
UNION ALL
SELECT 'dim_clinical' AS table_name, business_key, n.clinical_key IS NOT NULL AS in_export,
       COALESCE(u.fact_rows, 0) AS fact_rows
FROM used_clinical u FULL JOIN (SELECT clinical_key, clinical_key AS business_key FROM wh_clinical) n USING (business_key)
UNION ALL
SELECT 'dim_payment' AS table_name, business_key, n.payment_key IS NOT NULL AS in_export,
       COALESCE(u.fact_rows, 0) AS fact_rows
FROM used_payment u FULL JOIN (SELECT payment_key, payment_key AS business_key FROM wh_payment) n USING (business_key)
UNION ALL
SELECT 'dim_admission' AS table_name, business_key, n.admission_key IS NOT NULL AS in_export,
       COALESCE(u.fact_rows, 0) AS fact_rows
FROM used_admission u FULL JOIN (SELECT admission_key, admission_key AS business_key FROM wh_admission) n USING (business_key)
