-- Fetches with the payload of the one just before, and the first fetch of each such run.
WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) *, kind = 'activities' AND coalesce(try(json_type(payload)) = 'ARRAY', false) AND EXISTS (
        SELECT 1 FROM json_each(CASE WHEN json_valid(payload) THEN payload ELSE '[]' END) e
        WHERE coalesce(json_type(e.value, '$.activityId'), 'NULL') = 'NULL') AS stays
    FROM raw_fetches WHERE kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'steps')
), compared AS (
    SELECT *, coalesce(error IS NULL AND NOT stays AND payload = lag(CASE WHEN error IS NULL THEN payload END) OVER same_day, false) AS repeats
    FROM fetches WINDOW same_day AS (PARTITION BY user_id, kind, date ORDER BY fetched_at, fetch_id)
), runs AS (
    SELECT *, last_value(CASE WHEN NOT repeats THEN fetch_id END IGNORE NULLS) OVER
        (PARTITION BY user_id, kind, date ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS kept_fetch_id
    FROM compared
)
SELECT fetch_id, user_id, kind, date, kept_fetch_id FROM runs WHERE repeats
