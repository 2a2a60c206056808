-- uses: stage_activities, stage_heart_rate
-- Start days of staged activities without a staged heart-rate row.
SELECT a.user_id, CAST(a.start_time AS DATE) AS date, count(*) AS activities
FROM stage_activities a
WHERE a.start_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_heart_rate h WHERE h.user_id = a.user_id AND h.date = CAST(a.start_time AS DATE))
GROUP BY 1, 2
