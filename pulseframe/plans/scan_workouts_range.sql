-- Current workouts overlapping 2022-01-01 .. 2022-03-31 (whole UTC days), flattened, newest start first, in DuckDB SQL.
WITH c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM workouts) WHERE rn = 1
)
SELECT
    id AS id,
    user_id AS user_id,
    created_at AS created_at,
    updated_at AS updated_at,
    "start" AS start,
    "end" AS end,
    timezone_offset AS timezone_offset,
    sport_id AS sport_id,
    score_state AS score_state,
    score.strain AS score_strain,
    score.average_heart_rate AS score_average_heart_rate,
    score.max_heart_rate AS score_max_heart_rate,
    score.kilojoule AS score_kilojoule,
    score.percent_recorded AS score_percent_recorded,
    score.distance_meter AS score_distance_meter,
    score.altitude_gain_meter AS score_altitude_gain_meter,
    score.altitude_change_meter AS score_altitude_change_meter,
    score.zone_duration.zone_zero_milli AS score_zone_duration_zone_zero_milli,
    score.zone_duration.zone_one_milli AS score_zone_duration_zone_one_milli,
    score.zone_duration.zone_two_milli AS score_zone_duration_zone_two_milli,
    score.zone_duration.zone_three_milli AS score_zone_duration_zone_three_milli,
    score.zone_duration.zone_four_milli AS score_zone_duration_zone_four_milli,
    score.zone_duration.zone_five_milli AS score_zone_duration_zone_five_milli
FROM c
WHERE "start" < '2022-03-31 23:59:59+00'::TIMESTAMPTZ AND ("end" IS NULL OR "end" >= '2022-01-01 00:00:00+00'::TIMESTAMPTZ)
ORDER BY "start" DESC, id
