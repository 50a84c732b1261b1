-- Report 4.2 over the stored warehouse: mean stay by non-NULL race within
-- each severity label (groups of >= 100) against the label's mean stay over
-- all complete rows joined to their clinical row alone.
WITH g AS (
    SELECT pt.race, c.severity_label, COUNT(*) AS n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS s, CAST(COUNT(f.length_of_stay) AS HUGEINT) AS cnt
    FROM wh_encounter f
    JOIN wh_patient pt ON f.patient_id = pt.patient_id
    JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    WHERE f.has_complete_data AND pt.race IS NOT NULL
    GROUP BY pt.race, c.severity_label
    HAVING COUNT(*) >= 100
), b AS (
    SELECT c.severity_label, SUM(CAST(f.length_of_stay AS HUGEINT)) AS bs, CAST(COUNT(f.length_of_stay) AS HUGEINT) AS bc
    FROM wh_encounter f JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    WHERE f.has_complete_data
    GROUP BY c.severity_label
), x AS (
    SELECT g.*, b.bs, b.bc, g.s * b.bc - b.bs * g.cnt AS gap_n, g.cnt * b.bc AS gap_d
    FROM g JOIN b ON g.severity_label IS NOT DISTINCT FROM b.severity_label
)
SELECT race, severity_label, CAST(n AS BIGINT) AS total_cases,
       CASE WHEN cnt = 0 THEN NULL ELSE CAST(sign(s) * ((2 * abs(s) * 100 + cnt) // (2 * cnt)) AS DOUBLE) / 100 END AS group_avg_los,
       CASE WHEN bc = 0 THEN NULL ELSE CAST(sign(bs) * ((2 * abs(bs) * 100 + bc) // (2 * bc)) AS DOUBLE) / 100 END AS benchmark_los,
       CASE WHEN gap_d = 0 THEN NULL
            ELSE CAST(sign(gap_n) * ((2 * abs(gap_n) * 100 + gap_d) // (2 * gap_d)) AS DOUBLE) / 100 END AS los_variance
FROM x
