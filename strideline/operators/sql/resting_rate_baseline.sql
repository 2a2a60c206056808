-- uses: stage_heart_rate
-- Mean resting rate of the 28 days before each staged day with a non-zero rate, and the deviation from it.
WITH r AS (SELECT user_id, date, resting_heart_rate FROM stage_heart_rate WHERE coalesce(resting_heart_rate, 0) <> 0)
SELECT a.user_id, a.date, a.resting_heart_rate,
       avg(CAST(b.resting_heart_rate AS DOUBLE)) AS baseline,
       count(b.date) AS prior_days,
       a.resting_heart_rate - avg(CAST(b.resting_heart_rate AS DOUBLE)) AS deviation
FROM r a LEFT JOIN r b ON b.user_id = a.user_id AND b.date BETWEEN a.date - 28 AND a.date - 1
GROUP BY a.user_id, a.date, a.resting_heart_rate
