-- Report 1.2 over the stored warehouse: each facility group of >= 100
-- complete rows banded against its region's quartiles of group mean cost
-- (linear interpolation as in regional_cost_quartiles).
WITH g AS (
    SELECT h.hospital_service_area AS region, h.facility_name, COUNT(*) AS n,
           SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS cost_cents, COUNT(f.total_costs) AS cost_n,
           CAST(SUM(CAST(f.total_costs * 100 AS HUGEINT)) AS DOUBLE) / CAST(COUNT(f.total_costs) AS DOUBLE) AS m
    FROM wh_encounter f JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    WHERE f.has_complete_data
    GROUP BY h.hospital_service_area, h.facility_name
    HAVING COUNT(*) >= 100
), ranked AS (
    SELECT region, m,
           ROW_NUMBER() OVER (PARTITION BY region ORDER BY m) - 1 AS i,
           COUNT(*) OVER (PARTITION BY region) AS k
    FROM g
), pos AS (
    SELECT DISTINCT region, k, p, (k - 1) * p AS position,
           floor((k - 1) * p) AS lo, ceil((k - 1) * p) AS hi
    FROM ranked, (VALUES (CAST(0.25 AS DOUBLE)), (CAST(0.75 AS DOUBLE))) ps(p)
), q AS (
    SELECT pos.region, pos.p,
           CASE WHEN MIN(CASE WHEN r.i IN (pos.lo, pos.hi) THEN r.m END) = MAX(CASE WHEN r.i IN (pos.lo, pos.hi) THEN r.m END) THEN MAX(CASE WHEN r.i = pos.lo THEN r.m END)
                ELSE (pos.hi - pos.position) * MAX(CASE WHEN r.i = pos.lo THEN r.m END)
                     + (pos.position - pos.lo) * MAX(CASE WHEN r.i = pos.hi THEN r.m END) END AS v
    FROM pos JOIN ranked r ON r.region = pos.region
    GROUP BY pos.region, pos.p, pos.position, pos.lo, pos.hi
), bounds AS (
    SELECT region, MAX(CASE WHEN p = 0.25 THEN v END) AS p25, MAX(CASE WHEN p = 0.75 THEN v END) AS p75
    FROM q GROUP BY region
)
SELECT g.region, g.facility_name, CAST(g.n AS BIGINT) AS encounters,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) AS DOUBLE) / 100 END AS avg_cost,
       CASE WHEN g.m >= b.p75 THEN 'High Cost' WHEN g.m <= b.p25 THEN 'Low Cost' ELSE 'Mid Cost' END AS cost_position
FROM g JOIN bounds b ON g.region = b.region
