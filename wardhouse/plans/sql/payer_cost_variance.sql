-- Report 3.2 over the stored warehouse: each payer category's mean cost p
-- against the mean b of all complete rows (payerless and unmatched included);
-- gap = 100 * (p - b) / b = 100 * (s*bc - bs*c) / (c*bs), exactly.
WITH g AS (
    SELECT p.payer_category,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS s, COUNT(f.total_costs) AS c
    FROM wh_encounter f JOIN wh_payment p ON f.payment_id = p.payment_id
    WHERE f.has_complete_data
    GROUP BY p.payer_category
), b AS (
    SELECT SUM(CAST(total_costs * 100 AS HUGEINT)) AS bs, COUNT(total_costs) AS bc
    FROM wh_encounter WHERE has_complete_data
), x AS (
    SELECT g.payer_category, g.s, CAST(g.c AS HUGEINT) AS c, b.bs, CAST(b.bc AS HUGEINT) AS bc,
           100 * (g.s * b.bc - b.bs * g.c) AS gap_n, CAST(g.c AS HUGEINT) * b.bs AS gap_d
    FROM g CROSS JOIN b
)
SELECT payer_category,
       CASE WHEN c = 0 THEN NULL ELSE CAST(sign(s) * ((2 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 END AS avg_cost,
       CASE WHEN bc = 0 THEN NULL ELSE CAST(sign(bs) * ((2 * abs(bs) + bc) // (2 * bc)) AS DOUBLE) / 100 END AS benchmark,
       CASE WHEN gap_d = 0 THEN NULL
            ELSE CAST(sign(gap_n) * sign(gap_d) * ((2 * abs(gap_n) * 100 + abs(gap_d)) // (2 * abs(gap_d))) AS DOUBLE) / 100 END AS pct_variance
FROM x
