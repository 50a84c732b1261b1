-- Row count of each warehouse table.
SELECT 'dim_hospital' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows FROM wh_hospital
UNION ALL SELECT 'dim_patient', CAST(COUNT(*) AS BIGINT) FROM wh_patient
UNION ALL SELECT 'dim_clinical', CAST(COUNT(*) AS BIGINT) FROM wh_clinical
UNION ALL SELECT 'dim_payment', CAST(COUNT(*) AS BIGINT) FROM wh_payment
UNION ALL SELECT 'dim_admission', CAST(COUNT(*) AS BIGINT) FROM wh_admission
UNION ALL SELECT 'fact_hospital_encounter', CAST(COUNT(*) AS BIGINT) FROM wh_encounter
