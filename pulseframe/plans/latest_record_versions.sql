-- Current version per record key with distinct-version and row counts, in DuckDB SQL.
WITH raw AS (
    SELECT 'cycles' AS dataset, id AS record_id, user_id, created_at, updated_at, score_state FROM cycles
    UNION ALL
    SELECT 'recoveries', cycle_id, user_id, created_at, updated_at, score_state FROM recoveries
    UNION ALL
    SELECT 'sleeps', id, user_id, created_at, updated_at, score_state FROM sleeps
    UNION ALL
    SELECT 'workouts', id, user_id, created_at, updated_at, score_state FROM workouts
), counts AS (
    SELECT dataset, record_id, count(DISTINCT updated_at) AS versions, count(*) AS copies
    FROM raw GROUP BY dataset, record_id
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, record_id ORDER BY updated_at DESC) AS rn FROM raw)
    WHERE rn = 1
)
SELECT n.dataset, n.record_id, n.user_id, n.created_at, n.updated_at, n.score_state, c.versions, c.copies
FROM newest AS n JOIN counts AS c USING (dataset, record_id)
