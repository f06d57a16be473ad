-- Rows and leaf-column counts of each record table, in DuckDB SQL.
SELECT 'cycles' AS dataset, count(*) AS rows, CAST(12 AS INTEGER) AS columns FROM cycles
UNION ALL
SELECT 'recoveries' AS dataset, count(*) AS rows, CAST(12 AS INTEGER) AS columns FROM recoveries
UNION ALL
SELECT 'sleeps' AS dataset, count(*) AS rows, CAST(25 AS INTEGER) AS columns FROM sleeps
UNION ALL
SELECT 'workouts' AS dataset, count(*) AS rows, CAST(23 AS INTEGER) AS columns FROM workouts
