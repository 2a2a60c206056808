-- Aging of each stored day against the age in completed years; 25 without a usable birth date.
WITH given AS (
    SELECT user_id, fetched_at, fetch_id, CASE WHEN coalesce(try(json_valid(payload)), false) THEN json_extract(payload, '$.userData.birthDate') END AS v
    FROM account_fetches WHERE kind = 'user_settings' AND error IS NULL
), born AS (
    SELECT user_id, arg_max(TRY_CAST(v ->> '$' AS DATE), (fetched_at, fetch_id)) AS birth
    FROM given
    WHERE json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '\d{4}-\d{2}-\d{2}') AND TRY_CAST(v ->> '$' AS DATE) IS NOT NULL
    GROUP BY user_id
), aged AS (
    SELECT m.*, CASE WHEN date_sub('year', birth, m.date) >= 1 THEN year(m.date) - year(birth) - (strftime(m.date, '%m%d') < strftime(birth, '%m%d'))::INT ELSE 25 END AS age
    FROM daily_metrics_store m LEFT JOIN born USING (user_id)
), older AS (
    SELECT *, (CASE WHEN resting_heart_rate <> 0 THEN resting_heart_rate - 50 ELSE 0 END - 2 * activities_count) AS tenths FROM aged
)
SELECT user_id, date, age AS chronological_age, CAST(age + tenths * 0.1 AS DECIMAL(12, 1)) AS biological_age,
       CAST(tenths * -0.1 AS DECIMAL(12, 1)) AS years_gained, tenths / 10.0 / age AS aging_velocity
FROM older
