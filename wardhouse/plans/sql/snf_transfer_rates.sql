-- Report 5.3 over the stored warehouse: the 15 facility names with >= 500
-- complete rows and the highest rounded 'Skilled Nursing' share, ties by name.
WITH g AS (
    SELECT h.facility_name, CAST(COUNT(*) AS HUGEINT) AS n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS los_sum, COUNT(f.length_of_stay) AS los_n,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Skilled Nursing%') AS snf
    FROM wh_encounter f
    JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY h.facility_name
    HAVING COUNT(*) >= 500
), m AS (
    SELECT *, (2 * snf * 1000 + n) // (2 * n) AS snf_q FROM g
)
SELECT facility_name, CAST(n AS BIGINT) AS total_cases,
       CAST(snf_q AS DOUBLE) / 10 AS snf_transfer_pct,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los
FROM m
ORDER BY snf_q DESC, facility_name NULLS LAST
LIMIT 15
