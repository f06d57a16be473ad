-- Current cycles overlapping 2022-01-01 .. 2022-03-31 (whole UTC days), newest start first, in DuckDB SQL.
WITH c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM cycles) WHERE rn = 1
)
SELECT
    id AS id,
    user_id AS user_id,
    created_at AS created_at,
    updated_at AS updated_at,
    "start" AS start,
    "end" AS end,
    timezone_offset AS timezone_offset,
    score_state AS score_state,
    score.strain AS strain,
    score.kilojoule AS kilojoule,
    score.average_heart_rate AS average_heart_rate,
    score.max_heart_rate AS max_heart_rate
FROM c
WHERE "start" < '2022-03-31 23:59:59+00'::TIMESTAMPTZ AND ("end" IS NULL OR "end" >= '2022-01-01 00:00:00+00'::TIMESTAMPTZ)
ORDER BY "start" DESC, id
