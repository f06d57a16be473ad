-- Rule-violation counts per record table and check, in DuckDB SQL.
SELECT 'cycles' AS dataset, 'repeated_row' AS "check", (SELECT count(*) FROM cycles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cycles)) AS failing
UNION ALL
SELECT 'cycles', 'superseded_version', (SELECT count(*) FROM (SELECT DISTINCT * FROM cycles)) - (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM cycles) WHERE rn = 1))
UNION ALL
SELECT 'cycles', 'null_score', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM cycles) WHERE rn = 1) WHERE score IS NULL)
UNION ALL
SELECT 'cycles', 'state_mismatch', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM cycles) WHERE rn = 1) WHERE (score IS NULL AND score_state = 'SCORED') OR (score IS NOT NULL AND score_state <> 'SCORED'))
UNION ALL
SELECT 'cycles', 'end_before_start', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM cycles) WHERE rn = 1) WHERE "end" < "start")
UNION ALL
SELECT 'recoveries' AS dataset, 'repeated_row' AS "check", (SELECT count(*) FROM recoveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recoveries)) AS failing
UNION ALL
SELECT 'recoveries', 'superseded_version', (SELECT count(*) FROM (SELECT DISTINCT * FROM recoveries)) - (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn FROM recoveries) WHERE rn = 1))
UNION ALL
SELECT 'recoveries', 'null_score', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn FROM recoveries) WHERE rn = 1) WHERE score IS NULL)
UNION ALL
SELECT 'recoveries', 'state_mismatch', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn FROM recoveries) WHERE rn = 1) WHERE (score IS NULL AND score_state = 'SCORED') OR (score IS NOT NULL AND score_state <> 'SCORED'))
UNION ALL
SELECT 'recoveries', 'missing_sleep', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn FROM recoveries) WHERE rn = 1) AS r WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sleeps) WHERE rn = 1) AS s WHERE s.user_id = r.user_id AND s.id = r.sleep_id))
UNION ALL
SELECT 'recoveries', 'missing_cycle', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn FROM recoveries) WHERE rn = 1) AS r WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM cycles) WHERE rn = 1) AS y WHERE y.user_id = r.user_id AND y.id = r.cycle_id))
UNION ALL
SELECT 'sleeps' AS dataset, 'repeated_row' AS "check", (SELECT count(*) FROM sleeps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sleeps)) AS failing
UNION ALL
SELECT 'sleeps', 'superseded_version', (SELECT count(*) FROM (SELECT DISTINCT * FROM sleeps)) - (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sleeps) WHERE rn = 1))
UNION ALL
SELECT 'sleeps', 'null_score', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sleeps) WHERE rn = 1) WHERE score IS NULL)
UNION ALL
SELECT 'sleeps', 'state_mismatch', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sleeps) WHERE rn = 1) WHERE (score IS NULL AND score_state = 'SCORED') OR (score IS NOT NULL AND score_state <> 'SCORED'))
UNION ALL
SELECT 'sleeps', 'end_before_start', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sleeps) WHERE rn = 1) WHERE "end" < "start")
UNION ALL
SELECT 'workouts' AS dataset, 'repeated_row' AS "check", (SELECT count(*) FROM workouts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workouts)) AS failing
UNION ALL
SELECT 'workouts', 'superseded_version', (SELECT count(*) FROM (SELECT DISTINCT * FROM workouts)) - (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM workouts) WHERE rn = 1))
UNION ALL
SELECT 'workouts', 'null_score', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM workouts) WHERE rn = 1) WHERE score IS NULL)
UNION ALL
SELECT 'workouts', 'state_mismatch', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM workouts) WHERE rn = 1) WHERE (score IS NULL AND score_state = 'SCORED') OR (score IS NOT NULL AND score_state <> 'SCORED'))
UNION ALL
SELECT 'workouts', 'end_before_start', (SELECT count(*) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM workouts) WHERE rn = 1) WHERE "end" < "start")
