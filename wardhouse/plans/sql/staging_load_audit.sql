-- Export text the build cannot read, counted by column and text: money that
-- is not a number after removing '$' and ',' (empty money is NULL, not bad),
-- stay text that is not an integer after removing '+', year text that is not
-- an integer (surrounding spaces ignored).
WITH cells AS (
    SELECT 'total_charges' AS column_name, total_charges AS bad_text,
           NULLIF(replace(replace(total_charges, '$', ''), ',', ''), '') IS NOT NULL
           AND TRY_CAST(NULLIF(replace(replace(total_charges, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) IS NULL AS bad
    FROM discharges
    UNION ALL
    SELECT 'total_costs', total_costs,
           NULLIF(replace(replace(total_costs, '$', ''), ',', ''), '') IS NOT NULL
           AND TRY_CAST(NULLIF(replace(replace(total_costs, '$', ''), ',', ''), '') AS DECIMAL(25, 6)) IS NULL
    FROM discharges
    UNION ALL
    SELECT 'length_of_stay', length_of_stay, TRY_CAST(trim(replace(length_of_stay, '+', '')) AS INTEGER) IS NULL
    FROM discharges
    UNION ALL
    SELECT 'discharge_year', discharge_year, TRY_CAST(trim(discharge_year) AS INTEGER) IS NULL
    FROM discharges
)
SELECT column_name, bad_text, CAST(COUNT(*) AS BIGINT) AS rows
FROM cells
WHERE bad_text IS NOT NULL AND bad
GROUP BY column_name, bad_text
