-- Report 3.3 over the stored warehouse: payer category mix (1 place) of the
-- 20 largest facility names with >= 500 complete rows that have a payer.
WITH g AS (
    SELECT h.facility_name, CAST(COUNT(*) AS HUGEINT) AS n,
           COUNT(*) FILTER (WHERE p.payer_category = 'Medicare') AS medicare,
           COUNT(*) FILTER (WHERE p.payer_category = 'Medicaid') AS medicaid,
           COUNT(*) FILTER (WHERE p.payer_category = 'Private') AS private,
           COUNT(*) FILTER (WHERE p.payer_category = 'Self-Pay') AS self_pay,
           COUNT(*) FILTER (WHERE p.payer_category = 'Government') AS government,
           COUNT(*) FILTER (WHERE p.payer_category = 'Other') AS other
    FROM wh_encounter f
    JOIN wh_hospital h ON f.hospital_id = h.hospital_id
    JOIN wh_payment p ON f.payment_id = p.payment_id
    WHERE f.has_complete_data
    GROUP BY h.facility_name
    HAVING COUNT(*) >= 500
)
SELECT facility_name, CAST(n AS BIGINT) AS total_cases,
       CAST((2 * medicare * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS medicare_pct,
       CAST((2 * medicaid * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS medicaid_pct,
       CAST((2 * private * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS private_pct,
       CAST((2 * self_pay * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS self_pay_pct,
       CAST((2 * government * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS government_pct,
       CAST((2 * other * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS other_pay_pct
FROM g
ORDER BY n DESC, facility_name NULLS LAST
LIMIT 20
