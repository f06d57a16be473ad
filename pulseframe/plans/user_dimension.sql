-- One row per user from profiles and the winning distinct body row, in DuckDB SQL.
WITH body AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY weight_kilogram DESC NULLS LAST, height_meter DESC NULLS LAST, max_heart_rate DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM body_measurements))
    WHERE rn = 1
)
SELECT coalesce(p.user_id, b.user_id) AS user_id, p.email, p.first_name, p.last_name,
       b.height_meter, b.weight_kilogram, b.max_heart_rate
FROM profiles AS p
FULL OUTER JOIN body AS b ON p.user_id = b.user_id
