-- Workout maxima per user and UTC day over current workout versions, in DuckDB SQL.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM workouts) WHERE rn = 1
)
SELECT user_id,
       CAST(timezone('UTC', created_at) AS DATE) AS workout_date,
       count(*) AS workouts,
       max(score.strain) AS workout_strain,
       max(score.average_heart_rate) AS workout_average_heart_rate,
       max(score.max_heart_rate) AS workout_max_heart_rate,
       max(score.kilojoule) AS workout_kilojoule,
       max(score.percent_recorded) AS percent_recorded,
       max(score.zone_duration.zone_one_milli) AS zone_one,
       max(score.zone_duration.zone_two_milli) AS zone_two,
       max(score.zone_duration.zone_three_milli) AS zone_thee,
       max(score.zone_duration.zone_four_milli) AS zone_four,
       max(score.zone_duration.zone_five_milli) AS zone_five,
       max(CAST(hour(timezone('America/Chicago', created_at))
                + minute(timezone('America/Chicago', created_at)) / 60 AS DOUBLE)) AS workout_start_time
FROM w
GROUP BY 1, 2
