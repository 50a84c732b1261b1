-- Raw export rows that do not become fact rows, with their raw text.
SELECT hospital_service_area, hospital_county, operating_certificate_number, permanent_facility_id,
       facility_name, age_group, zip_code_3_digits, gender, race, ethnicity, length_of_stay,
       type_of_admission, patient_disposition, discharge_year, ccsr_diagnosis_code,
       ccsr_diagnosis_description, ccsr_procedure_code, ccsr_procedure_description, apr_drg_code,
       apr_drg_description, apr_mdc_code, apr_mdc_description, apr_severity_of_illness_code,
       apr_severity_of_illness_description, apr_risk_of_mortality, apr_medical_surgical_description,
       payment_typology_1, payment_typology_2, payment_typology_3, birth_weight,
       emergency_department_indicator, total_charges, total_costs
FROM stg
WHERE NOT (charges_clean IS NOT NULL AND costs_clean IS NOT NULL
           AND hospital_key IN (SELECT hospital_id FROM wh_hospital)
           AND patient_key IN (SELECT patient_id FROM wh_patient)
           AND clinical_key IN (SELECT clinical_id FROM wh_clinical)
           AND admission_key IN (SELECT admission_id FROM wh_admission))
