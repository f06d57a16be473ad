-- Every stored sleep row with one column per leaf, in DuckDB SQL.
SELECT
    id AS id,
    user_id AS user_id,
    created_at AS created_at,
    updated_at AS updated_at,
    "start" AS start,
    "end" AS end,
    timezone_offset AS timezone_offset,
    nap AS nap,
    score_state AS score_state,
    score.stage_summary.total_in_bed_time_milli AS score_stage_summary_total_in_bed_time_milli,
    score.stage_summary.total_awake_time_milli AS score_stage_summary_total_awake_time_milli,
    score.stage_summary.total_no_data_time_milli AS score_stage_summary_total_no_data_time_milli,
    score.stage_summary.total_light_sleep_time_milli AS score_stage_summary_total_light_sleep_time_milli,
    score.stage_summary.total_slow_wave_sleep_time_milli AS score_stage_summary_total_slow_wave_sleep_time_milli,
    score.stage_summary.total_rem_sleep_time_milli AS score_stage_summary_total_rem_sleep_time_milli,
    score.stage_summary.sleep_cycle_count AS score_stage_summary_sleep_cycle_count,
    score.stage_summary.disturbance_count AS score_stage_summary_disturbance_count,
    score.sleep_needed.baseline_milli AS score_sleep_needed_baseline_milli,
    score.sleep_needed.need_from_sleep_debt_milli AS score_sleep_needed_need_from_sleep_debt_milli,
    score.sleep_needed.need_from_recent_strain_milli AS score_sleep_needed_need_from_recent_strain_milli,
    score.sleep_needed.need_from_recent_nap_milli AS score_sleep_needed_need_from_recent_nap_milli,
    score.respiratory_rate AS score_respiratory_rate,
    score.sleep_performance_percentage AS score_sleep_performance_percentage,
    score.sleep_consistency_percentage AS score_sleep_consistency_percentage,
    score.sleep_efficiency_percentage AS score_sleep_efficiency_percentage
FROM sleeps
