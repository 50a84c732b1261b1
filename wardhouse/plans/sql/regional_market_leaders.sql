-- Report 1.1 over the stored warehouse: per region, facilities with the
-- largest volume (dense rank <= 5 among groups of >= 100 complete rows).
-- Exact rounding, half away from zero: q = (2*|N| + D) // (2*D) on HUGEINT,
-- where N is the numerator already scaled by 10^places.
WITH g AS (
    SELECT h.hospital_service_area AS region, h.facility_name,
           COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           SUM(CAST(f.length_of_stay AS HUGEINT)) AS los_sum, COUNT(f.length_of_stay) AS los_n
    FROM wh_encounter f JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    WHERE f.has_complete_data
    GROUP BY h.hospital_service_area, h.facility_name
    HAVING COUNT(*) >= 100
), r AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY region ORDER BY n DESC) AS rk FROM g
)
SELECT region, facility_name, CAST(n AS BIGINT) AS total_encounters,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost_per_case,
       CASE WHEN los_n = 0 THEN NULL
            ELSE CAST(sign(los_sum) * ((2 * abs(los_sum) * 10 + los_n) // (2 * los_n)) AS DOUBLE) / 10 END AS avg_los,
       CAST(rk AS BIGINT) AS regional_volume_rank
FROM r
WHERE rk <= 5
