-- Non-null count of every leaf of each record table, by header position, in DuckDB SQL.
SELECT 'cycles' AS dataset, 0 AS position, 'id' AS column_name, count(id) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 1 AS position, 'user_id' AS column_name, count(user_id) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 2 AS position, 'created_at' AS column_name, count(created_at) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 3 AS position, 'updated_at' AS column_name, count(updated_at) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 4 AS position, 'start' AS column_name, count("start") AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 5 AS position, 'end' AS column_name, count("end") AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 6 AS position, 'timezone_offset' AS column_name, count(timezone_offset) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 7 AS position, 'score_state' AS column_name, count(score_state) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 8 AS position, 'score_strain' AS column_name, count(score.strain) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 9 AS position, 'score_kilojoule' AS column_name, count(score.kilojoule) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 10 AS position, 'score_average_heart_rate' AS column_name, count(score.average_heart_rate) AS non_null FROM cycles
UNION ALL
SELECT 'cycles' AS dataset, 11 AS position, 'score_max_heart_rate' AS column_name, count(score.max_heart_rate) AS non_null FROM cycles
UNION ALL
SELECT 'recoveries' AS dataset, 0 AS position, 'cycle_id' AS column_name, count(cycle_id) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 1 AS position, 'sleep_id' AS column_name, count(sleep_id) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 2 AS position, 'user_id' AS column_name, count(user_id) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 3 AS position, 'created_at' AS column_name, count(created_at) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 4 AS position, 'updated_at' AS column_name, count(updated_at) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 5 AS position, 'score_state' AS column_name, count(score_state) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 6 AS position, 'score_user_calibrating' AS column_name, count(score.user_calibrating) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 7 AS position, 'score_recovery_score' AS column_name, count(score.recovery_score) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 8 AS position, 'score_resting_heart_rate' AS column_name, count(score.resting_heart_rate) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 9 AS position, 'score_hrv_rmssd_milli' AS column_name, count(score.hrv_rmssd_milli) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 10 AS position, 'score_spo2_percentage' AS column_name, count(score.spo2_percentage) AS non_null FROM recoveries
UNION ALL
SELECT 'recoveries' AS dataset, 11 AS position, 'score_skin_temp_celsius' AS column_name, count(score.skin_temp_celsius) AS non_null FROM recoveries
UNION ALL
SELECT 'sleeps' AS dataset, 0 AS position, 'id' AS column_name, count(id) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 1 AS position, 'user_id' AS column_name, count(user_id) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 2 AS position, 'created_at' AS column_name, count(created_at) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 3 AS position, 'updated_at' AS column_name, count(updated_at) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 4 AS position, 'start' AS column_name, count("start") AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 5 AS position, 'end' AS column_name, count("end") AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 6 AS position, 'timezone_offset' AS column_name, count(timezone_offset) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 7 AS position, 'nap' AS column_name, count(nap) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 8 AS position, 'score_state' AS column_name, count(score_state) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 9 AS position, 'score_stage_summary_total_in_bed_time_milli' AS column_name, count(score.stage_summary.total_in_bed_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 10 AS position, 'score_stage_summary_total_awake_time_milli' AS column_name, count(score.stage_summary.total_awake_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 11 AS position, 'score_stage_summary_total_no_data_time_milli' AS column_name, count(score.stage_summary.total_no_data_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 12 AS position, 'score_stage_summary_total_light_sleep_time_milli' AS column_name, count(score.stage_summary.total_light_sleep_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 13 AS position, 'score_stage_summary_total_slow_wave_sleep_time_milli' AS column_name, count(score.stage_summary.total_slow_wave_sleep_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 14 AS position, 'score_stage_summary_total_rem_sleep_time_milli' AS column_name, count(score.stage_summary.total_rem_sleep_time_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 15 AS position, 'score_stage_summary_sleep_cycle_count' AS column_name, count(score.stage_summary.sleep_cycle_count) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 16 AS position, 'score_stage_summary_disturbance_count' AS column_name, count(score.stage_summary.disturbance_count) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 17 AS position, 'score_sleep_needed_baseline_milli' AS column_name, count(score.sleep_needed.baseline_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 18 AS position, 'score_sleep_needed_need_from_sleep_debt_milli' AS column_name, count(score.sleep_needed.need_from_sleep_debt_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 19 AS position, 'score_sleep_needed_need_from_recent_strain_milli' AS column_name, count(score.sleep_needed.need_from_recent_strain_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 20 AS position, 'score_sleep_needed_need_from_recent_nap_milli' AS column_name, count(score.sleep_needed.need_from_recent_nap_milli) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 21 AS position, 'score_respiratory_rate' AS column_name, count(score.respiratory_rate) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 22 AS position, 'score_sleep_performance_percentage' AS column_name, count(score.sleep_performance_percentage) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 23 AS position, 'score_sleep_consistency_percentage' AS column_name, count(score.sleep_consistency_percentage) AS non_null FROM sleeps
UNION ALL
SELECT 'sleeps' AS dataset, 24 AS position, 'score_sleep_efficiency_percentage' AS column_name, count(score.sleep_efficiency_percentage) AS non_null FROM sleeps
UNION ALL
SELECT 'workouts' AS dataset, 0 AS position, 'id' AS column_name, count(id) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 1 AS position, 'user_id' AS column_name, count(user_id) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 2 AS position, 'created_at' AS column_name, count(created_at) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 3 AS position, 'updated_at' AS column_name, count(updated_at) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 4 AS position, 'start' AS column_name, count("start") AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 5 AS position, 'end' AS column_name, count("end") AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 6 AS position, 'timezone_offset' AS column_name, count(timezone_offset) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 7 AS position, 'sport_id' AS column_name, count(sport_id) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 8 AS position, 'score_state' AS column_name, count(score_state) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 9 AS position, 'score_strain' AS column_name, count(score.strain) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 10 AS position, 'score_average_heart_rate' AS column_name, count(score.average_heart_rate) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 11 AS position, 'score_max_heart_rate' AS column_name, count(score.max_heart_rate) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 12 AS position, 'score_kilojoule' AS column_name, count(score.kilojoule) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 13 AS position, 'score_percent_recorded' AS column_name, count(score.percent_recorded) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 14 AS position, 'score_distance_meter' AS column_name, count(score.distance_meter) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 15 AS position, 'score_altitude_gain_meter' AS column_name, count(score.altitude_gain_meter) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 16 AS position, 'score_altitude_change_meter' AS column_name, count(score.altitude_change_meter) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 17 AS position, 'score_zone_duration_zone_zero_milli' AS column_name, count(score.zone_duration.zone_zero_milli) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 18 AS position, 'score_zone_duration_zone_one_milli' AS column_name, count(score.zone_duration.zone_one_milli) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 19 AS position, 'score_zone_duration_zone_two_milli' AS column_name, count(score.zone_duration.zone_two_milli) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 20 AS position, 'score_zone_duration_zone_three_milli' AS column_name, count(score.zone_duration.zone_three_milli) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 21 AS position, 'score_zone_duration_zone_four_milli' AS column_name, count(score.zone_duration.zone_four_milli) AS non_null FROM workouts
UNION ALL
SELECT 'workouts' AS dataset, 22 AS position, 'score_zone_duration_zone_five_milli' AS column_name, count(score.zone_duration.zone_five_milli) AS non_null FROM workouts
