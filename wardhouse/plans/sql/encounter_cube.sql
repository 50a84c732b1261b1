-- Every combination of labels and all subtotals.
WITH cases AS (
    SELECT h.hospital_service_area AS region, f.discharge_year, y.payer_category, c.severity_label,
           f.length_of_stay, f.total_charges, f.total_costs
    FROM wh_encounter f
    LEFT JOIN wh_hospital h USING (hospital_id)
    LEFT JOIN wh_payment y USING (payment_id)
    LEFT JOIN wh_clinical c USING (clinical_id)
    WHERE f.has_complete_data
)
SELECT region, discharge_year, payer_category, severity_label,
       GROUPING(region) = 1 AS all_regions, GROUPING(discharge_year) = 1 AS all_years,
       GROUPING(payer_category) = 1 AS all_payers, GROUPING(severity_label) = 1 AS all_severities,
       COUNT(*) AS total_cases, CAST(SUM(length_of_stay) AS BIGINT) AS total_days,
       CAST(SUM(total_charges) AS DECIMAL(25, 2)) AS total_charges, CAST(SUM(total_costs) AS DECIMAL(25, 2)) AS total_costs
FROM cases GROUP BY CUBE (region, discharge_year, payer_category, severity_label)
