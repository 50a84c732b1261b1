-- Report 3.1 over the stored warehouse: volume, share, unit cost and spend
-- by payer category, among complete rows whose payer id matches.
WITH g AS (
    SELECT p.payer_category, COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n
    FROM wh_encounter f JOIN wh_payment p ON f.payment_id = p.payment_id
    WHERE f.has_complete_data
    GROUP BY p.payer_category
), t AS (
    SELECT *, CAST(SUM(n) OVER () AS HUGEINT) AS all_n FROM g
)
SELECT payer_category, CAST(n AS BIGINT) AS total_encounters,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + all_n) // (2 * all_n) AS DOUBLE) / 100 AS market_share_pct,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_unit_cost,
       CAST(sign(cost_cents) * ((2 * abs(cost_cents) + 1000000) // 2000000) AS DOUBLE) / 100 AS total_spend_millions
FROM t
