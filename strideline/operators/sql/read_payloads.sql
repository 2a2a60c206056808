-- Distinct fetches of the eight daily kinds requested in 2024, with a flag for one complete, valid JSON text.
SELECT DISTINCT ON (fetch_id) fetch_id, user_id, kind, date, fetched_at, payload, error,
       coalesce(try(json_valid(payload)), false) AND payload IS NOT NULL AS parsed_ok
FROM raw_fetches
WHERE kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'stress', 'body_composition', 'steps', 'activity_list')
  AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
