-- uses: stage_daily_stats
-- Steps and calories of the 30 days before 2025-01-01.
SELECT user_id, date, total_steps, total_calories, active_calories FROM stage_daily_stats
WHERE date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
