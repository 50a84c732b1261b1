-- The warehouse derived from the raw export `discharges`, as common table
-- expressions named like the stored tables, so that any query over the
-- stored warehouse can run over a fresh build instead.  Dimension ids are
-- the business keys themselves (ids are otherwise arbitrary).
WITH
stg AS (
    SELECT *,
           CAST(NULLIF(replace(replace(total_charges, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) AS charges_clean,
           CAST(NULLIF(replace(replace(total_costs, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) AS costs_clean,
           replace(length_of_stay, '+', '') AS stay_clean,
           emergency_department_indicator = 'Y' AS is_emergency,
           md5(concat(permanent_facility_id, facility_name, hospital_county, hospital_service_area)) AS hospital_key,
           md5(concat(age_group, gender, race, ethnicity)) AS patient_key,
           md5(concat(apr_drg_code, ccsr_diagnosis_code, apr_severity_of_illness_code)) AS clinical_key,
           md5(payment_typology_1) AS payment_key,
           md5(concat(type_of_admission, patient_disposition,
                      CASE WHEN emergency_department_indicator = 'Y' THEN 't'
                           WHEN emergency_department_indicator IS NOT NULL THEN 'f' END)) AS admission_key
    FROM discharges
),
wh_hospital AS (
    SELECT DISTINCT hospital_key AS hospital_id,
           COALESCE(permanent_facility_id, 'Unknown') AS permanent_facility_id, facility_name,
           COALESCE(hospital_county, 'Unknown') AS hospital_county,
           COALESCE(hospital_service_area, 'Unknown') AS hospital_service_area, hospital_key
    FROM stg WHERE facility_name IS NOT NULL AND facility_name <> ''
),
wh_patient AS (
    SELECT DISTINCT patient_key AS patient_id,
           CASE age_group WHEN '0 to 17' THEN '0-17' WHEN '18 to 29' THEN '18-29' WHEN '30 to 49' THEN '30-49'
                          WHEN '50 to 69' THEN '50-69' WHEN '70 or Older' THEN '70+' ELSE age_group END AS age_group,
           gender, race, ethnicity, patient_key
    FROM stg WHERE age_group IS NOT NULL
),
wh_clinical AS (
    SELECT clinical_key AS clinical_id, apr_drg_code, ccsr_diagnosis_code,
           apr_severity_of_illness_code AS apr_severity_code,
           MAX(ccsr_diagnosis_description) AS ccsr_diagnosis_description,
           MAX(apr_drg_description) AS apr_drg_description,
           CASE WHEN apr_severity_of_illness_code IN ('3', '4') THEN 'High Severity'
                WHEN apr_severity_of_illness_code IN ('0', '1', '2') THEN 'Low-Moderate Severity'
                ELSE 'Unknown' END AS severity_label,
           clinical_key
    FROM stg WHERE apr_drg_code IS NOT NULL
    GROUP BY clinical_key, apr_drg_code, ccsr_diagnosis_code, apr_severity_of_illness_code
),
wh_payment AS (
    SELECT DISTINCT payment_key AS payment_id, payment_typology_1 AS payment_typology,
           CASE WHEN payment_typology_1 LIKE '%Medicare%' THEN 'Medicare'
                WHEN payment_typology_1 LIKE '%Medicaid%' THEN 'Medicaid'
                WHEN payment_typology_1 LIKE '%Private%' OR payment_typology_1 LIKE '%Commercial%'
                     OR payment_typology_1 LIKE '%Blue Cross%' OR payment_typology_1 LIKE '%Managed Care%' THEN 'Private'
                WHEN payment_typology_1 LIKE '%Self%' THEN 'Self-Pay'
                WHEN payment_typology_1 LIKE '%Federal%' OR payment_typology_1 LIKE '%State%'
                     OR payment_typology_1 LIKE '%Local%' OR payment_typology_1 LIKE '%VA%'
                     OR payment_typology_1 LIKE '%Corrections%' THEN 'Government'
                ELSE 'Other' END AS payer_category,
           payment_key
    FROM stg WHERE payment_typology_1 IS NOT NULL
),
wh_admission AS (
    SELECT DISTINCT admission_key AS admission_id, type_of_admission, patient_disposition, is_emergency, admission_key
    FROM stg WHERE type_of_admission IS NOT NULL
),
fact_keys AS (
    SELECT s.*
    FROM stg s
    WHERE s.charges_clean IS NOT NULL AND s.costs_clean IS NOT NULL
      AND s.hospital_key IN (SELECT hospital_id FROM wh_hospital)
      AND s.patient_key IN (SELECT patient_id FROM wh_patient)
      AND s.clinical_key IN (SELECT clinical_id FROM wh_clinical)
      AND s.admission_key IN (SELECT admission_id FROM wh_admission)
),
wh_encounter AS (
    SELECT hospital_key AS hospital_id, patient_key AS patient_id, clinical_key AS clinical_id,
           payment_key AS payment_id, admission_key AS admission_id,
           hospital_key, patient_key, clinical_key, payment_key, admission_key,
           CAST(trim(discharge_year) AS INTEGER) AS discharge_year,
           CAST(trim(stay_clean) AS INTEGER) AS length_of_stay,
           CAST(charges_clean AS DECIMAL(15, 2)) AS total_charges,
           CAST(costs_clean AS DECIMAL(15, 2)) AS total_costs,
           CASE WHEN CAST(trim(stay_clean) AS INTEGER) > 0 THEN
               CAST(CAST(sign(costs_clean) * ((2 * abs(CAST(costs_clean * 1000000 AS HUGEINT))
                                               + 10000 * CAST(trim(stay_clean) AS INTEGER))
                                              // (20000 * CAST(trim(stay_clean) AS HUGEINT))) AS DECIMAL(15, 0))
                    * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(15, 2)) END AS cost_per_day,
           ccsr_procedure_code IS NOT NULL AND ccsr_procedure_code NOT IN ('', 'nan', 'NaN', 'N/A') AS has_procedure,
           TRUE AS has_complete_data
    FROM fact_keys
)
