-- Export records that occur more than once.
SELECT *, COUNT(*) AS copies FROM discharges GROUP BY ALL HAVING COUNT(*) > 1
