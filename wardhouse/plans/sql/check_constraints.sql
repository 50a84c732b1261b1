-- Violations of the declared primary-key, unique, not-null and foreign-key
-- rules of the stored warehouse: eighteen rows.
WITH
pk_h AS (SELECT hospital_id AS id, COUNT(*) AS n FROM wh_hospital GROUP BY hospital_id),
pk_p AS (SELECT patient_id AS id, COUNT(*) AS n FROM wh_patient GROUP BY patient_id),
pk_c AS (SELECT clinical_id AS id, COUNT(*) AS n FROM wh_clinical GROUP BY clinical_id),
pk_y AS (SELECT payment_id AS id, COUNT(*) AS n FROM wh_payment GROUP BY payment_id),
pk_a AS (SELECT admission_id AS id, COUNT(*) AS n FROM wh_admission GROUP BY admission_id),
pk_f AS (SELECT encounter_id AS id, COUNT(*) AS n FROM wh_encounter GROUP BY encounter_id),
uk_h AS (SELECT COUNT(*) AS n FROM wh_hospital WHERE hospital_key IS NOT NULL GROUP BY hospital_key),
uk_p AS (SELECT COUNT(*) AS n FROM wh_patient WHERE patient_key IS NOT NULL GROUP BY patient_key),
uk_c AS (SELECT COUNT(*) AS n FROM wh_clinical WHERE clinical_key IS NOT NULL GROUP BY clinical_key),
uk_y AS (SELECT COUNT(*) AS n FROM wh_payment WHERE payment_key IS NOT NULL GROUP BY payment_key),
uk_a AS (SELECT COUNT(*) AS n FROM wh_admission WHERE admission_key IS NOT NULL GROUP BY admission_key)
SELECT 'wh_hospital' AS table_name, 'primary_key' AS rule,
       CAST(COALESCE((SELECT SUM(n) FROM pk_h WHERE id IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'wh_hospital', 'unique_key', CAST(COALESCE((SELECT SUM(n) FROM uk_h WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_hospital', 'not_null', CAST((SELECT COUNT(*) FROM wh_hospital WHERE facility_name IS NULL) AS BIGINT)
UNION ALL SELECT 'wh_patient', 'primary_key', CAST(COALESCE((SELECT SUM(n) FROM pk_p WHERE id IS NULL OR n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_patient', 'unique_key', CAST(COALESCE((SELECT SUM(n) FROM uk_p WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_clinical', 'primary_key', CAST(COALESCE((SELECT SUM(n) FROM pk_c WHERE id IS NULL OR n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_clinical', 'unique_key', CAST(COALESCE((SELECT SUM(n) FROM uk_c WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_payment', 'primary_key', CAST(COALESCE((SELECT SUM(n) FROM pk_y WHERE id IS NULL OR n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_payment', 'unique_key', CAST(COALESCE((SELECT SUM(n) FROM uk_y WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_admission', 'primary_key', CAST(COALESCE((SELECT SUM(n) FROM pk_a WHERE id IS NULL OR n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_admission', 'unique_key', CAST(COALESCE((SELECT SUM(n) FROM uk_a WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'primary_key', CAST(COALESCE((SELECT SUM(n) FROM pk_f WHERE id IS NULL OR n > 1), 0) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'not_null', CAST((SELECT COUNT(*) FROM wh_encounter
        WHERE hospital_id IS NULL OR patient_id IS NULL OR clinical_id IS NULL OR admission_id IS NULL) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'fk_hospital_id', CAST((SELECT COUNT(*) FROM wh_encounter f
        WHERE f.hospital_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_hospital d WHERE d.hospital_id = f.hospital_id)) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'fk_patient_id', CAST((SELECT COUNT(*) FROM wh_encounter f
        WHERE f.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_patient d WHERE d.patient_id = f.patient_id)) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'fk_clinical_id', CAST((SELECT COUNT(*) FROM wh_encounter f
        WHERE f.clinical_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_clinical d WHERE d.clinical_id = f.clinical_id)) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'fk_payment_id', CAST((SELECT COUNT(*) FROM wh_encounter f
        WHERE f.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_payment d WHERE d.payment_id = f.payment_id)) AS BIGINT)
UNION ALL SELECT 'wh_encounter', 'fk_admission_id', CAST((SELECT COUNT(*) FROM wh_encounter f
        WHERE f.admission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_admission d WHERE d.admission_id = f.admission_id)) AS BIGINT)
