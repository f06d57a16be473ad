-- Current recoveries whose current cycle overlaps 2022-01-01 .. 2022-03-31, with their sleep's start, in DuckDB SQL.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn
        FROM recoveries) WHERE rn = 1
),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM cycles) WHERE rn = 1
),
s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM sleeps) WHERE rn = 1
),
in_range AS (
    SELECT user_id, id FROM c WHERE "start" < '2022-03-31 23:59:59+00'::TIMESTAMPTZ AND ("end" IS NULL OR "end" >= '2022-01-01 00:00:00+00'::TIMESTAMPTZ)
)
SELECT
    r.cycle_id AS cycle_id,
    r.sleep_id AS sleep_id,
    r.user_id AS user_id,
    r.created_at AS created_at,
    r.updated_at AS updated_at,
    r.score_state AS score_state,
    r.score.user_calibrating AS user_calibrating,
    r.score.recovery_score AS recovery_score,
    r.score.resting_heart_rate AS resting_heart_rate,
    r.score.hrv_rmssd_milli AS hrv_rmssd_milli,
    r.score.spo2_percentage AS spo2_percentage,
    r.score.skin_temp_celsius AS skin_temp_celsius,
    s."start" AS sleep_start
FROM r
JOIN in_range AS k ON k.user_id = r.user_id AND k.id = r.cycle_id
LEFT JOIN s ON s.user_id = r.user_id AND s.id = r.sleep_id
ORDER BY sleep_start DESC NULLS LAST, r.cycle_id
