-- uses: stage_stress_log
-- Per user and day, the latest logged stress row and the number of logged rows.
SELECT user_id, date, avg_stress_level, max_stress_level, stress_duration_seconds, rest_stress_duration,
       activity_stress_duration, low_stress_duration, medium_stress_duration, high_stress_duration, extracted_at, logged
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, date) AS logged
    FROM stage_stress_log
) WHERE rn = 1
