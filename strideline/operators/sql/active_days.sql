-- Stored days with at least one activity, per user.
SELECT user_id, count(*) FILTER (WHERE activities_count > 0) AS streak_days FROM daily_metrics_store GROUP BY user_id
