-- Report 2.2 over the stored warehouse: DRG description and severity groups
-- ranked by rounded total spend (millions, 2 places) and by volume; the 20
-- best spend ranks, ties at the cut broken by the group labels.
WITH g AS (
    SELECT c.apr_drg_description AS diagnosis, c.severity_label AS severity, COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n
    FROM wh_encounter f JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    WHERE f.has_complete_data
    GROUP BY c.apr_drg_description, c.severity_label
), m AS (
    SELECT *,
           CASE WHEN cost_n = 0 THEN NULL
                ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost,
           sign(cost_cents) * ((2 * abs(cost_cents) + 1000000) // 2000000) AS spend_hundredths
    FROM g
), r AS (
    SELECT *,
           RANK() OVER (ORDER BY spend_hundredths DESC NULLS FIRST) AS financial_impact_rank,
           RANK() OVER (ORDER BY n DESC) AS volume_rank
    FROM m
)
SELECT diagnosis, severity, CAST(n AS BIGINT) AS total_cases, avg_cost,
       CAST(spend_hundredths AS DOUBLE) / 100 AS total_spend_millions,
       CAST(financial_impact_rank AS BIGINT) AS financial_impact_rank,
       CAST(volume_rank AS BIGINT) AS volume_rank
FROM r
ORDER BY financial_impact_rank, diagnosis NULLS LAST, severity NULLS LAST
LIMIT 20
