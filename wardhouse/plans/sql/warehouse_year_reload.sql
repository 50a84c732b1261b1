-- The stored fact with the year 2022 replaced by the export's rows, ids shown as business keys.
WITH kept AS (
    SELECT h.hospital_key, p.patient_key, c.clinical_key, y.payment_key, a.admission_key, f.discharge_year,
           f.length_of_stay, f.total_charges, f.total_costs, f.cost_per_day, f.has_procedure, f.has_complete_data
    FROM wh_encounter f
    LEFT JOIN wh_hospital h USING (hospital_id)
    LEFT JOIN wh_patient p USING (patient_id)
    LEFT JOIN wh_clinical c USING (clinical_id)
    LEFT JOIN wh_payment y USING (payment_id)
    LEFT JOIN wh_admission a USING (admission_id)
    WHERE f.discharge_year IS DISTINCT FROM 2022
)
-- The tables built from the export follow.
SELECT * FROM kept
UNION ALL
SELECT hospital_key, patient_key, clinical_key, payment_key, admission_key, discharge_year, length_of_stay,
       total_charges, total_costs, cost_per_day, has_procedure, has_complete_data
FROM wh_encounter WHERE discharge_year = 2022
