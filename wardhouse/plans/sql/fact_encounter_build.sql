-- Fact rows of the raw export with business keys in place of ids.
SELECT hospital_key, patient_key, clinical_key, payment_key, admission_key, discharge_year, length_of_stay,
       total_charges, total_costs, cost_per_day, has_procedure, has_complete_data
FROM wh_encounter
