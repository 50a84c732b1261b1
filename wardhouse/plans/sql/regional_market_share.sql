-- Report 1.3 over the stored warehouse: share of the region's volume among
-- groups of >= 100 complete rows, for dense ranks <= 10.
WITH g AS (
    SELECT h.hospital_service_area AS region, h.facility_name, COUNT(*) AS n
    FROM wh_encounter f JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    WHERE f.has_complete_data
    GROUP BY h.hospital_service_area, h.facility_name
    HAVING COUNT(*) >= 100
), r AS (
    SELECT *, CAST(SUM(n) OVER (PARTITION BY region) AS HUGEINT) AS region_n,
           DENSE_RANK() OVER (PARTITION BY region ORDER BY n DESC) AS rk
    FROM g
)
SELECT region, facility_name, CAST(n AS BIGINT) AS hospital_volume,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + region_n) // (2 * region_n) AS DOUBLE) / 100 AS market_share_pct,
       CAST(rk AS BIGINT) AS regional_rank
FROM r
WHERE rk <= 10
