-- Latest profile, settings and devices payloads per user; only users whose three latest fetches succeeded.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, kind ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM account_fetches WHERE kind IN ('profile', 'user_settings', 'devices')
    ) WHERE rn = 1
)
SELECT user_id,
       max(payload) FILTER (WHERE kind = 'profile') AS profile,
       max(payload) FILTER (WHERE kind = 'user_settings') AS user_settings,
       max(payload) FILTER (WHERE kind = 'devices') AS devices
FROM latest
GROUP BY user_id
HAVING count(*) FILTER (WHERE error IS NULL AND payload IS NOT NULL AND coalesce(try(json_valid(payload)), false)) = 3
