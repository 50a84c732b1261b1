-- The five business keys of every raw export row.
SELECT md5(concat(permanent_facility_id, facility_name, hospital_county, hospital_service_area)) AS hospital_key,
       md5(concat(age_group, gender, race, ethnicity)) AS patient_key,
       md5(concat(apr_drg_code, ccsr_diagnosis_code, apr_severity_of_illness_code)) AS clinical_key,
       md5(payment_typology_1) AS payment_key,
       md5(concat(type_of_admission, patient_disposition,
                  CASE WHEN emergency_department_indicator = 'Y' THEN 't'
                       WHEN emergency_department_indicator IS NOT NULL THEN 'f' END)) AS admission_key
FROM discharges
