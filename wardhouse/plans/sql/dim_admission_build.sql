-- The admission dimension of the raw export; the id is the first 15 hex digits of
-- the business key read as an integer.
SELECT CAST(('0x' || substr(admission_key, 1, 15)) AS BIGINT) AS admission_id, type_of_admission, patient_disposition, is_emergency, admission_key
FROM wh_admission
