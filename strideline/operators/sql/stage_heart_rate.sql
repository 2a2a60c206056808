-- uses: normalize_heart_rate
-- First write of each (user_id, date): earliest extracted_at, then smallest fetch_id.
SELECT user_id, date, resting_heart_rate, min_heart_rate, max_heart_rate, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at, fetch_id) AS rn
    FROM normalize_heart_rate
) WHERE rn = 1
