-- uses: payload_outcomes
-- Groups of (user, kind, day) whose latest distinct fetch has outcome error, with attempts and the last error text.
WITH f AS (
    SELECT o.*, r.error FROM payload_outcomes o
    JOIN (SELECT DISTINCT ON (fetch_id) fetch_id, error FROM raw_fetches) r USING (fetch_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, kind, date ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, kind, date) AS attempts
    FROM f
)
SELECT user_id, kind, date, attempts, fetched_at AS last_fetched_at, error AS last_error
FROM ranked WHERE rn = 1 AND outcome = 'error'
