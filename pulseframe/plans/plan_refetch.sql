-- Stretches between a user's first and last cycle start that no cycle covers.
WITH c AS (
    SELECT user_id, start, "end" FROM cycles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
r AS (
    SELECT user_id, created_at FROM recoveries
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) = 1
),
w AS (
    SELECT user_id, start FROM workouts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
closed AS (
    SELECT
        user_id,
        start,
        coalesce("end", (SELECT min(n.start) FROM c AS n WHERE n.user_id = c.user_id AND n.start > c.start)) AS until
    FROM c
),
-- Covered stretches, and empty ones at the bounds.
spans AS (
    SELECT user_id, start, until FROM closed WHERE until > start
    UNION ALL
    SELECT user_id, min(start), min(start) FROM c GROUP BY user_id
    UNION ALL
    SELECT user_id, max(start), max(start) FROM c GROUP BY user_id
),
reached AS (
    SELECT
        user_id,
        start AS gap_end,
        max(until) OVER (
            PARTITION BY user_id ORDER BY start, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start
    FROM spans
)
SELECT
    user_id,
    gap_start,
    gap_end,
    (SELECT count(*) FROM r WHERE r.user_id = g.user_id AND created_at >= gap_start AND created_at < gap_end) AS recoveries,
    (SELECT count(*) FROM w WHERE w.user_id = g.user_id AND start >= gap_start AND start < gap_end) AS workouts
FROM reached AS g
WHERE gap_end > gap_start
