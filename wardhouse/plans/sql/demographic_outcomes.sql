-- Report 4.1 over the stored warehouse: volume, stay, mortality and home
-- discharge by age group and gender, dispositions matched ignoring case.
WITH g AS (
    SELECT pt.age_group, pt.gender, CAST(COUNT(*) AS HUGEINT) AS n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS los_sum, COUNT(f.length_of_stay) AS los_n,
           COUNT(*) FILTER (WHERE lower(a.patient_disposition) LIKE '%expired%') AS deaths,
           COUNT(*) FILTER (WHERE lower(a.patient_disposition) LIKE '%home%') AS home
    FROM wh_encounter f
    JOIN wh_patient pt ON f.patient_id = pt.patient_id
    JOIN wh_admission a ON f.admission_id = a.admission_id
    WHERE f.has_complete_data
    GROUP BY pt.age_group, pt.gender
), t AS (
    SELECT *, CAST(SUM(n) OVER () AS HUGEINT) AS all_n FROM g
)
SELECT age_group, gender, CAST(n AS BIGINT) AS total_cases,
       CAST((2 * n * 10000 + all_n) // (2 * all_n) AS DOUBLE) / 100 AS pct_of_total,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los,
       CAST((2 * deaths * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS mortality_rate_pct,
       CAST((2 * home * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS home_discharge_pct
FROM t
