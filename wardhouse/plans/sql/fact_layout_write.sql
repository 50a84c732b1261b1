-- The stored fact written in the lookup layout and read back: every row and
-- value unchanged.
SELECT encounter_id, hospital_id, patient_id, clinical_id, payment_id, admission_id, discharge_year,
       length_of_stay, total_charges, total_costs, cost_per_day, has_procedure, has_complete_data
FROM wh_encounter
