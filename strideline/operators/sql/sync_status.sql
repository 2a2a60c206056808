-- Per wearer: last processed time, stored days, active or pending.
SELECT w.user_id, max(m.processed_at) AS last_sync, count(m.date) AS total_days,
       CASE WHEN count(m.date) > 0 THEN 'active' ELSE 'pending' END AS status
FROM (SELECT DISTINCT user_id FROM wearers) w LEFT JOIN daily_metrics_store m USING (user_id)
GROUP BY w.user_id
