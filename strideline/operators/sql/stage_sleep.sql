-- uses: normalize_sleep
-- First write of each (user_id, date): earliest extracted_at, then smallest fetch_id.
SELECT user_id, date, total_sleep_seconds, deep_sleep_seconds, light_sleep_seconds, rem_sleep_seconds, sleep_score, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at, fetch_id) AS rn
    FROM normalize_sleep
) WHERE rn = 1
