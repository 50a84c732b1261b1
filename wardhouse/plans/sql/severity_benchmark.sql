-- Report 2.1 over the stored warehouse: resource use by severity label.
-- Daily intensity is the mean over rows with stay > 0 and a cost of
-- cost / stay: per severity and stay value, the summed cents S over stay l
-- is rounded half away from zero to 16 places (units of 1e-16 dollars:
-- (2 * S * 1e14 + l) // (2 * l)); those are summed and divided by the rows, and a
-- mean within the error of that rounding of a half counts as a half.
WITH s AS (
    SELECT c.severity_label, f.length_of_stay, COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           COUNT(f.length_of_stay) AS stay_rows,
           SUM(CASE WHEN f.length_of_stay > 0 AND f.total_costs IS NOT NULL
                    THEN CAST(f.total_costs * 100 AS HUGEINT) END) AS daily_cents,
           COUNT(*) FILTER (WHERE f.length_of_stay > 0 AND f.total_costs IS NOT NULL) AS daily_rows,
           COUNT(*) FILTER (WHERE f.has_procedure) AS procedures
    FROM wh_encounter f JOIN wh_clinical c ON f.clinical_id = c.clinical_id
    WHERE f.has_complete_data
    GROUP BY c.severity_label, f.length_of_stay
), g AS (
    SELECT severity_label, SUM(n) AS n, SUM(cost_cents) AS cost_cents, SUM(cost_n) AS cost_n,
           SUM(CAST(length_of_stay AS HUGEINT) * stay_rows) AS los_sum, SUM(stay_rows) AS los_n,
           SUM(CASE WHEN daily_cents IS NOT NULL THEN
                   sign(daily_cents) * ((2 * abs(daily_cents) * CAST(100000000000000 AS HUGEINT) + length_of_stay)
                                        // (2 * CAST(length_of_stay AS HUGEINT))) END) AS daily_units,
           COUNT(daily_cents) AS daily_parts,
           CAST(SUM(daily_rows) AS HUGEINT) AS daily_n,
           SUM(procedures) AS procedures
    FROM s
    GROUP BY severity_label
)
SELECT severity_label, CAST(n AS BIGINT) AS total_cases,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los,
       CASE WHEN daily_n = 0 THEN NULL
            ELSE CAST(sign(daily_units) * ((2 * (abs(daily_units) + daily_parts) + daily_n * CAST(100000000000000 AS HUGEINT))
                      // (2 * daily_n * CAST(100000000000000 AS HUGEINT))) AS DOUBLE) / 100 END AS avg_daily_intensity,
       CAST((2 * CAST(procedures AS HUGEINT) * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS procedure_rate_pct
FROM g
