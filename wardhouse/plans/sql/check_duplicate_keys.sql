-- Business keys held by more than one row of any stored dimension.
WITH k AS (
    SELECT 'dim_hospital' AS table_name, hospital_key AS hospital_key FROM wh_hospital
    UNION ALL SELECT 'dim_patient', patient_key FROM wh_patient
    UNION ALL SELECT 'dim_clinical', clinical_key FROM wh_clinical
    UNION ALL SELECT 'dim_payment', payment_key FROM wh_payment
    UNION ALL SELECT 'dim_admission', admission_key FROM wh_admission
)
SELECT table_name, hospital_key, CAST(COUNT(*) AS BIGINT) AS count
FROM k
GROUP BY table_name, hospital_key
HAVING COUNT(*) > 1
