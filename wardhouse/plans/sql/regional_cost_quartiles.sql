-- Per region: facility groups of >= 100 complete rows and the 25th and 75th
-- percentiles of their mean cost (each group weighted once).  The mean is the
-- double cents_sum / count, in cents; percentiles interpolate linearly between
-- ranks: at position (k - 1) * p, (hi - pos) * v_lo + (pos - lo) * v_hi.
WITH g AS (
    SELECT h.hospital_service_area AS region, h.facility_name,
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
    SELECT pos.region, pos.k, pos.p,
           CASE WHEN MIN(CASE WHEN r.i IN (pos.lo, pos.hi) THEN r.m END) = MAX(CASE WHEN r.i IN (pos.lo, pos.hi) THEN r.m END) THEN MAX(CASE WHEN r.i = pos.lo THEN r.m END)
                ELSE (pos.hi - pos.position) * MAX(CASE WHEN r.i = pos.lo THEN r.m END)
                     + (pos.position - pos.lo) * MAX(CASE WHEN r.i = pos.hi THEN r.m END) END AS v
    FROM pos JOIN ranked r ON r.region = pos.region
    GROUP BY pos.region, pos.k, pos.p, pos.position, pos.lo, pos.hi
)
SELECT region, CAST(k AS BIGINT) AS facilities,
       MAX(CASE WHEN p = 0.25 THEN v END) / 100 AS p25_cost,
       MAX(CASE WHEN p = 0.75 THEN v END) / 100 AS p75_cost
FROM q
GROUP BY region, k
