-- The raw export after cleaning: exact money (every '$' and ',' removed,
-- '' as NULL) and stays without '+'; every other column unchanged.
SELECT hospital_service_area, hospital_county, operating_certificate_number, permanent_facility_id,
       facility_name, age_group, zip_code_3_digits, gender, race, ethnicity,
       replace(length_of_stay, '+', '') AS length_of_stay,
       type_of_admission, patient_disposition, discharge_year, ccsr_diagnosis_code,
       ccsr_diagnosis_description, ccsr_procedure_code, ccsr_procedure_description, apr_drg_code,
       apr_drg_description, apr_mdc_code, apr_mdc_description, apr_severity_of_illness_code,
       apr_severity_of_illness_description, apr_risk_of_mortality, apr_medical_surgical_description,
       payment_typology_1, payment_typology_2, payment_typology_3, birth_weight,
       emergency_department_indicator,
       CAST(NULLIF(replace(replace(total_charges, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) AS total_charges,
       CAST(NULLIF(replace(replace(total_costs, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) AS total_costs
FROM discharges
