-- The clinical dimension of the raw export; the id is the first 15 hex digits of
-- the business key read as an integer.
SELECT CAST(('0x' || substr(clinical_key, 1, 15)) AS BIGINT) AS clinical_id, apr_drg_code, ccsr_diagnosis_code, apr_severity_code, ccsr_diagnosis_description, apr_drg_description, severity_label, clinical_key
FROM wh_clinical
