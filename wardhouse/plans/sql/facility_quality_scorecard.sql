-- Report 5.2 over the stored warehouse: the 20 facility names with >= 1,000
-- complete rows and the lowest rounded 'Expired' share, ties by name.
WITH g AS (
    SELECT h.facility_name, CAST(COUNT(*) AS HUGEINT) AS n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS los_sum, COUNT(f.length_of_stay) AS los_n,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Expired%') AS deaths,
           COUNT(*) FILTER (WHERE a.patient_disposition LIKE '%Home%') AS home
    FROM wh_encounter f
    JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY h.facility_name
    HAVING COUNT(*) >= 1000
), m AS (
    SELECT *, (2 * deaths * 10000 + n) // (2 * n) AS mortality_q FROM g
)
SELECT facility_name, CAST(n AS BIGINT) AS total_cases,
       CAST(mortality_q AS DOUBLE) / 100 AS mortality_rate_pct,
       CAST((2 * home * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS home_discharge_rate_pct,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los
FROM m
ORDER BY mortality_q, facility_name NULLS LAST
LIMIT 20
