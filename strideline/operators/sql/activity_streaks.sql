-- Per user: longest run of consecutive stored days with an activity, and the run that ends on the latest stored day.
WITH active AS (
    SELECT user_id, date FROM daily_metrics_store WHERE activities_count > 0
), runs AS (
    SELECT a.user_id, a.date AS run_start, min(e.date) AS run_end
    FROM active a
    JOIN active e ON e.user_id = a.user_id AND e.date >= a.date
    WHERE NOT EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id AND p.date = a.date - 1)
      AND NOT EXISTS (SELECT 1 FROM active n WHERE n.user_id = e.user_id AND n.date = e.date + 1)
    GROUP BY a.user_id, a.date
), latest AS (
    SELECT user_id, max(date) AS latest FROM daily_metrics_store GROUP BY 1
)
SELECT l.user_id,
       CAST(coalesce(max(r.run_end - r.run_start + 1), 0) AS BIGINT) AS longest_streak,
       CAST(coalesce(max(CASE WHEN r.run_end = l.latest THEN r.run_end - r.run_start + 1 END), 0) AS BIGINT) AS current_streak
FROM latest l LEFT JOIN runs r USING (user_id)
GROUP BY l.user_id
