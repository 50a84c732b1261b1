-- NULL count of each foreign key of the stored fact.
SELECT CAST(COUNT(*) FILTER (WHERE hospital_id IS NULL) AS BIGINT) AS null_hospital_id,
       CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_patient_id,
       CAST(COUNT(*) FILTER (WHERE clinical_id IS NULL) AS BIGINT) AS null_clinical_id,
       CAST(COUNT(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_payment_id,
       CAST(COUNT(*) FILTER (WHERE admission_id IS NULL) AS BIGINT) AS null_admission_id
FROM wh_encounter
