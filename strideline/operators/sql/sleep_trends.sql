-- uses: stage_sleep
-- Per user, aligned arrays of staged sleep from 2024-12-02 to 2024-12-31 (30 days before 2025-01-01).
SELECT user_id, list(date ORDER BY date) AS dates,
       list(total_sleep_seconds ORDER BY date) AS total_sleep_seconds,
       list(deep_sleep_seconds ORDER BY date) AS deep_sleep_seconds,
       list(light_sleep_seconds ORDER BY date) AS light_sleep_seconds,
       list(rem_sleep_seconds ORDER BY date) AS rem_sleep_seconds,
       list(sleep_score ORDER BY date) AS sleep_score
FROM stage_sleep WHERE date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
GROUP BY user_id
