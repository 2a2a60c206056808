-- uses: daily_rollup
-- 25 + (rate - 50) / 10 - count / 5, exactly; a NULL or zero rate contributes 0.
SELECT user_id, date,
       CAST(25 + CASE WHEN coalesce(resting_heart_rate, 0) = 0 THEN 0 ELSE (resting_heart_rate - 50) * 0.1 END
            - activities_count * 0.2 AS DECIMAL(5, 2)) AS biological_age
FROM daily_rollup
