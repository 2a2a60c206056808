-- uses: normalize_heart_rate, normalize_activities, stage_heart_rate, stage_activities
-- For each fetch day b in order and each day it touches, the metrics computed from what was staged by runs up to b.
-- A key's first write is staged by the run of its fetch day, so "staged up to b" means staged on or before b.
WITH touches AS (
    SELECT DISTINCT CAST(extracted_at AS DATE) AS batch_date, user_id, date FROM normalize_heart_rate
    UNION
    SELECT DISTINCT CAST(extracted_at AS DATE), user_id, CAST(start_time AS DATE) FROM normalize_activities WHERE start_time IS NOT NULL
), rolled AS (
    SELECT t.batch_date, t.user_id, t.date, h.resting_heart_rate,
           count(a.user_id) AS n, sum(a.distance_meters) AS metres, sum(a.duration_seconds) AS seconds
    FROM touches t
    JOIN stage_heart_rate h ON h.user_id = t.user_id AND h.date = t.date AND CAST(h.extracted_at AS DATE) <= t.batch_date
    LEFT JOIN stage_activities a ON a.user_id = t.user_id AND CAST(a.start_time AS DATE) = t.date
                                AND CAST(a.extracted_at AS DATE) <= t.batch_date
    GROUP BY 1, 2, 3, 4
), scored AS (
    SELECT *, CAST(25 + CASE WHEN coalesce(resting_heart_rate, 0) = 0 THEN 0 ELSE (resting_heart_rate - 50) * 0.1 END
                   - n * 0.2 AS DECIMAL(5, 2)) AS age
    FROM rolled
)
SELECT batch_date, user_id, date, resting_heart_rate, CAST(n AS INTEGER) AS activities_count,
       CAST(round(coalesce(metres, 0) * 0.001, 2) AS DECIMAL(10, 2)) AS total_distance_km,
       CAST(round(CAST(coalesce(seconds, 0) AS DECIMAL(20, 0)) / 60, 0) AS INTEGER) AS total_activity_duration_minutes,
       age AS biological_age,
       CAST(floor(least(100, greatest(70, 100 - 2 * abs(age - 22)))) AS INTEGER) AS longevity_score
FROM scored
