-- uses: stage_heart_rate, stage_activities
-- Each staged heart-rate day left-joined to the staged activities starting on that calendar day.
SELECT h.user_id, h.date, h.resting_heart_rate, a.user_id IS NOT NULL AS matched,
       a.activity_id, a.distance_meters, a.duration_seconds
FROM stage_heart_rate h
LEFT JOIN stage_activities a ON a.user_id = h.user_id AND CAST(a.start_time AS DATE) = h.date
