-- uses: normalize_daily_stats
-- First write of each (user_id, date): earliest extracted_at, then smallest fetch_id.
SELECT user_id, date, total_steps, total_distance_meters, total_calories, active_calories, bmr_calories, highly_active_seconds, active_seconds, sedentary_seconds, sleeping_seconds, floors_climbed, floors_descended, intensity_minutes_goal, intensity_minutes, vigorous_intensity_minutes, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at, fetch_id) AS rn
    FROM normalize_daily_stats
) WHERE rn = 1
