-- Staging rows against stored fact rows.
SELECT 'Staging Table' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows FROM discharges
UNION ALL
SELECT 'Fact Table', CAST(COUNT(*) AS BIGINT) FROM wh_encounter
