-- The patient dimension of the raw export; the id is the first 15 hex digits of
-- the business key read as an integer.
SELECT CAST(('0x' || substr(patient_key, 1, 15)) AS BIGINT) AS patient_id, age_group, gender, race, ethnicity, patient_key
FROM wh_patient
