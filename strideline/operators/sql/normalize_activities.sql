-- One typed row per accepted element of every distinct successful activities fetch whose payload is a
-- JSON list. Missing keys take defaults ('unknown', 'Activity', zeros); JSON nulls stay NULL; numbers
-- round half away from zero and must fit their column; the start is 'yyyy-MM-dd HH:mm:ss' or blank;
-- type over 50 or name over 255 characters, a non-object activityType or element rejects the element.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'activities' AND error IS NULL
), el AS (
    SELECT f.fetch_id, f.user_id, f.date, f.fetched_at, CAST(e.key AS INTEGER) AS position, e.value AS v
    FROM f, json_each(f.j) e WHERE json_type(f.j) = 'ARRAY'
), parts AS (
    SELECT *,
        json_type(v) AS vt,
        json_type(v, '$.activityType') AS at_t,
        json_type(v, '$.activityType.typeKey') AS tk_t,
        json_extract_string(v, '$.activityType.typeKey') AS tk_s,
        json_type(v, '$.activityName') AS nm_t, json_extract_string(v, '$.activityName') AS nm_s,
        json_type(v, '$.startTimeLocal') AS st_t, json_extract_string(v, '$.startTimeLocal') AS st_s,
        json_type(v, '$.activityId') AS id_t, round(try_cast(json_extract_string(v, '$.activityId') AS DECIMAL(38, 10)), 0) AS id_n,
        json_type(v, '$.duration') AS du_t, round(try_cast(json_extract_string(v, '$.duration') AS DECIMAL(38, 10)), 0) AS du_n,
        json_type(v, '$.distance') AS di_t, round(try_cast(json_extract_string(v, '$.distance') AS DECIMAL(38, 10)), 2) AS di_n,
        json_type(v, '$.calories') AS ca_t, round(try_cast(json_extract_string(v, '$.calories') AS DECIMAL(38, 10)), 0) AS ca_n,
        json_type(v, '$.averageHR') AS ah_t, round(try_cast(json_extract_string(v, '$.averageHR') AS DECIMAL(38, 10)), 0) AS ah_n,
        json_type(v, '$.maxHR') AS mh_t, round(try_cast(json_extract_string(v, '$.maxHR') AS DECIMAL(38, 10)), 0) AS mh_n,
        json_type(v, '$.averageSpeed') AS sp_t, round(try_cast(json_extract_string(v, '$.averageSpeed') AS DECIMAL(38, 10)), 3) AS sp_n,
        json_type(v, '$.elevationGain') AS el_t, round(try_cast(json_extract_string(v, '$.elevationGain') AS DECIMAL(38, 10)), 2) AS el_n
    FROM el
), typed AS (
    SELECT *,
        CASE WHEN at_t IS NULL OR tk_t IS NULL THEN 'unknown' WHEN tk_t = 'NULL' THEN NULL ELSE tk_s END AS activity_type,
        CASE WHEN nm_t IS NULL THEN 'Activity' WHEN nm_t = 'NULL' THEN NULL ELSE nm_s END AS activity_name,
        CASE WHEN st_t IS NULL OR st_t = 'NULL' OR (st_t = 'VARCHAR' AND st_s = '') THEN NULL
             ELSE try_strptime(st_s, '%Y-%m-%d %H:%M:%S') END AS start_ts,
        (st_t IS NOT NULL AND st_t <> 'NULL' AND NOT (st_t = 'VARCHAR' AND st_s = '')
         AND NOT (st_t = 'VARCHAR' AND regexp_full_match(st_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  AND try_strptime(st_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS bad_start
    FROM parts
), checked AS (
    SELECT *,
        (vt <> 'OBJECT' OR (at_t IS NOT NULL AND at_t <> 'OBJECT') OR bad_start
         OR (id_t IS NOT NULL AND id_t <> 'NULL' AND (id_n IS NULL OR id_n < -9223372036854775808 OR id_n > 9223372036854775807))
         OR (du_t IS NOT NULL AND du_t <> 'NULL' AND (du_n IS NULL OR du_n < -2147483648 OR du_n > 2147483647))
         OR (ca_t IS NOT NULL AND ca_t <> 'NULL' AND (ca_n IS NULL OR ca_n < -2147483648 OR ca_n > 2147483647))
         OR (ah_t IS NOT NULL AND ah_t <> 'NULL' AND (ah_n IS NULL OR ah_n < -2147483648 OR ah_n > 2147483647))
         OR (mh_t IS NOT NULL AND mh_t <> 'NULL' AND (mh_n IS NULL OR mh_n < -2147483648 OR mh_n > 2147483647))
         OR (di_t IS NOT NULL AND di_t <> 'NULL' AND (di_n IS NULL OR abs(di_n) >= 100000000))
         OR (sp_t IS NOT NULL AND sp_t <> 'NULL' AND (sp_n IS NULL OR abs(sp_n) >= 10000000))
         OR (el_t IS NOT NULL AND el_t <> 'NULL' AND (el_n IS NULL OR abs(el_n) >= 100000000))
         OR coalesce(length(activity_type) > 50, false) OR coalesce(length(activity_name) > 255, false)) AS rejected
    FROM typed
)
SELECT fetch_id, position, user_id, date,
    CAST(id_n AS BIGINT) AS activity_id,
    activity_type, activity_name,
    start_ts AS start_time,
    CAST(CASE WHEN du_t IS NULL THEN 0 ELSE du_n END AS INTEGER) AS duration_seconds,
    CAST(CASE WHEN di_t IS NULL THEN 0 ELSE di_n END AS DECIMAL(10, 2)) AS distance_meters,
    CAST(CASE WHEN ca_t IS NULL THEN 0 ELSE ca_n END AS INTEGER) AS calories,
    CAST(ah_n AS INTEGER) AS avg_heart_rate,
    CAST(mh_n AS INTEGER) AS max_heart_rate,
    CAST(CASE WHEN sp_t IS NULL THEN 0 ELSE sp_n END AS DECIMAL(10, 3)) AS avg_speed,
    CAST(CASE WHEN el_t IS NULL THEN 0 ELSE el_n END AS DECIMAL(10, 2)) AS elevation_gain,
    fetched_at AS extracted_at
FROM checked WHERE NOT rejected
