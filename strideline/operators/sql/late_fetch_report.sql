-- Fetches and failures per kind and lag in days between the fetch day and the requested day.
SELECT kind, CAST(CAST(fetched_at AS DATE) - date AS INTEGER) AS lag_days, count(*) AS fetches, count(error) AS failed
FROM (SELECT DISTINCT ON (fetch_id) * FROM raw_fetches) GROUP BY 1, 2
