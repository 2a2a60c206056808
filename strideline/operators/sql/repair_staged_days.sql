-- uses: normalize_heart_rate, normalize_sleep, normalize_daily_stats
-- Measures that a day's first fetch lacks, with the first value of a later one; a resting rate of 0 is no value.
WITH measured AS (
    SELECT 'stage_heart_rate' AS table_name, * FROM (
        SELECT fetch_id, user_id, date, extracted_at, CAST(COLUMNS(* EXCLUDE (fetch_id, user_id, date, extracted_at)) AS DOUBLE) FROM normalize_heart_rate)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (resting_heart_rate, min_heart_rate, max_heart_rate))
    UNION ALL BY NAME
    SELECT 'stage_sleep' AS table_name, * FROM (
        SELECT fetch_id, user_id, date, extracted_at, CAST(COLUMNS(* EXCLUDE (fetch_id, user_id, date, extracted_at)) AS DOUBLE) FROM normalize_sleep)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (total_sleep_seconds, deep_sleep_seconds, light_sleep_seconds, rem_sleep_seconds, sleep_score))
    UNION ALL BY NAME
    SELECT 'stage_daily_stats' AS table_name, * FROM (
        SELECT fetch_id, user_id, date, extracted_at, CAST(COLUMNS(* EXCLUDE (fetch_id, user_id, date, extracted_at)) AS DOUBLE) FROM normalize_daily_stats)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        total_steps, total_distance_meters, total_calories, active_calories, bmr_calories, highly_active_seconds, active_seconds,
        sedentary_seconds, sleeping_seconds, floors_climbed, floors_descended, intensity_minutes_goal, intensity_minutes, vigorous_intensity_minutes))
), judged AS (
    SELECT *, value IS NULL OR (column_name = 'resting_heart_rate' AND value = 0) AS missing FROM measured
), ranked AS (
    SELECT *, first_value(missing) OVER (PARTITION BY table_name, user_id, date, column_name ORDER BY extracted_at, fetch_id) AS lacked,
           row_number() OVER (PARTITION BY table_name, user_id, date, column_name ORDER BY missing, extracted_at, fetch_id) AS nth
    FROM judged
)
SELECT table_name, user_id, date, column_name, value FROM ranked WHERE lacked AND NOT missing AND nth = 1
