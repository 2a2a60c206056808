-- uses: normalize_stress
-- One row per (user_id, date, extracted_at): the smallest fetch_id's values.
SELECT user_id, date, avg_stress_level, max_stress_level, stress_duration_seconds, rest_stress_duration, activity_stress_duration, low_stress_duration, medium_stress_duration, high_stress_duration, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date, extracted_at ORDER BY fetch_id) AS rn
    FROM normalize_stress
) WHERE rn = 1
