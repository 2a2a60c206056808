-- Every activities element and whole payload that typed staging rejects, over distinct successful fetches of the
-- six staged kinds, with the first reason that applies: malformed, then out_of_range, then too_long.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, kind, date, payload, try(json(payload)) AS j
    FROM raw_fetches
    WHERE error IS NULL AND kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'stress', 'body_composition')
), el AS (
    SELECT f.fetch_id, f.user_id, f.kind, f.date, CAST(e.key AS INTEGER) AS position, e.value AS v
    FROM f, json_each(f.j) e WHERE f.kind = 'activities' AND json_type(f.j) = 'ARRAY'
), el_fields AS (
    SELECT el.fetch_id, el.position, k.key, k.typ, json_type(el.v, '$.' || k.key) AS t,
           CASE k.scale WHEN 0 THEN round(try_cast(json_extract_string(el.v, '$.' || k.key) AS DECIMAL(38, 10)), 0)
                        WHEN 2 THEN round(try_cast(json_extract_string(el.v, '$.' || k.key) AS DECIMAL(38, 10)), 2)
                        ELSE round(try_cast(json_extract_string(el.v, '$.' || k.key) AS DECIMAL(38, 10)), 3) END AS n
    FROM el, (VALUES ('activityId', 'bigint', 0), ('duration', 'int', 0), ('calories', 'int', 0), ('averageHR', 'int', 0),
                     ('maxHR', 'int', 0), ('distance', 'd10', 2), ('elevationGain', 'd10', 2), ('averageSpeed', 'd7', 3)) k(key, typ, scale)
), el_numbers AS (
    SELECT fetch_id, position,
        bool_or(t IS NOT NULL AND t <> 'NULL' AND t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS bad_type,
        bool_or(t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND (n IS NULL
            OR (typ = 'bigint' AND (n < -9223372036854775808 OR n > 9223372036854775807))
            OR (typ = 'int' AND (n < -2147483648 OR n > 2147483647))
            OR (typ = 'd10' AND abs(n) >= 100000000)
            OR (typ = 'd7' AND abs(n) >= 10000000))) AS out_of_range
    FROM el_fields GROUP BY 1, 2
), el_checked AS (
    SELECT el.*, x.bad_type, x.out_of_range,
        json_type(v) <> 'OBJECT' AS not_object,
        json_type(v, '$.activityType') IS NOT NULL AND json_type(v, '$.activityType') <> 'OBJECT' AS bad_activity_type,
        json_type(v, '$.startTimeLocal') AS st_t, json_extract_string(v, '$.startTimeLocal') AS st_s,
        CASE WHEN json_type(v, '$.activityType') IS NULL OR json_type(v, '$.activityType.typeKey') IS NULL THEN 'unknown'
             ELSE json_extract_string(v, '$.activityType.typeKey') END AS activity_type,
        CASE WHEN json_type(v, '$.activityName') IS NULL THEN 'Activity' ELSE json_extract_string(v, '$.activityName') END AS activity_name
    FROM el JOIN el_numbers x USING (fetch_id, position)
), el_reasons AS (
    SELECT fetch_id, position, user_id, kind, date,
        CASE WHEN not_object OR bad_activity_type OR bad_type
                  OR (st_t IS NOT NULL AND st_t <> 'NULL' AND NOT (st_t = 'VARCHAR' AND st_s = '')
                      AND NOT (st_t = 'VARCHAR' AND regexp_full_match(st_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                               AND try_strptime(st_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'malformed'
             WHEN out_of_range THEN 'out_of_range'
             WHEN coalesce(length(activity_type) > 50, false) OR coalesce(length(activity_name) > 255, false) THEN 'too_long'
        END AS reason,
        CAST(v AS VARCHAR) AS raw
    FROM el_checked
), counted AS (
    SELECT f.*, CASE WHEN kind = 'sleep' AND json_type(j) = 'ARRAY' THEN json_extract(j, '$[0]') ELSE j END AS c
    FROM f WHERE kind <> 'activities'
), objects AS (
    SELECT * FROM counted
    WHERE j IS NOT NULL
      AND NOT (json_type(j) = 'NULL' OR (json_type(j) = 'OBJECT' AND json_keys(j) = []))
      AND NOT (kind = 'sleep' AND ((json_type(j) = 'ARRAY' AND json_array_length(j) = 0) OR json_type(c) = 'NULL'
                                   OR (json_type(c) = 'OBJECT' AND json_keys(c) = [])
                                   OR (json_type(c) = 'ARRAY' AND json_array_length(c) = 0)))
), obj_fields AS (
    SELECT o.fetch_id, k.typ, json_type(o.c, k.path) AS t,
           CASE k.scale WHEN 0 THEN round(try_cast(json_extract_string(o.c, k.path) AS DECIMAL(38, 10)), 0)
                        ELSE round(try_cast(json_extract_string(o.c, k.path) AS DECIMAL(38, 10)), 2) END AS n,
           try_cast(json_extract_string(o.c, k.path) AS DOUBLE) AS x
    FROM objects o JOIN (VALUES
        ('heart_rate', '$.restingHeartRate', 'int', 0), ('heart_rate', '$.minHeartRate', 'int', 0), ('heart_rate', '$.maxHeartRate', 'int', 0),
        ('sleep', '$.sleepTimeSeconds', 'int', 0), ('sleep', '$.sleepLevels.deep.seconds', 'int', 0),
        ('sleep', '$.sleepLevels.light.seconds', 'int', 0), ('sleep', '$.sleepLevels.rem.seconds', 'int', 0), ('sleep', '$.sleepScores.overall', 'int', 0),
        ('daily_stats', '$.totalSteps', 'int', 0), ('daily_stats', '$.totalDistance', 'd10', 2), ('daily_stats', '$.totalKilocalories', 'int', 0),
        ('daily_stats', '$.activeKilocalories', 'int', 0), ('daily_stats', '$.bmrKilocalories', 'int', 0),
        ('daily_stats', '$.highlyActiveSeconds', 'int', 0), ('daily_stats', '$.activeSeconds', 'int', 0),
        ('daily_stats', '$.sedentarySeconds', 'int', 0), ('daily_stats', '$.sleepingSeconds', 'int', 0),
        ('daily_stats', '$.floorsAscended', 'dbl', 0), ('daily_stats', '$.floorsDescended', 'dbl', 0),
        ('daily_stats', '$.intensityMinutesGoal', 'int', 0), ('daily_stats', '$.moderateIntensityMinutes', 'int', 0),
        ('daily_stats', '$.vigorousIntensityMinutes', 'int', 0),
        ('stress', '$.averageStressLevel', 'int', 0), ('stress', '$.maxStressLevel', 'int', 0), ('stress', '$.stressDuration', 'int', 0),
        ('stress', '$.restStressDuration', 'int', 0), ('stress', '$.activityStressDuration', 'int', 0),
        ('stress', '$.lowStressDuration', 'int', 0), ('stress', '$.mediumStressDuration', 'int', 0), ('stress', '$.highStressDuration', 'int', 0),
        ('body_composition', '$.weight', 'dbl', 0), ('body_composition', '$.bmi', 'dbl', 0), ('body_composition', '$.bodyFatPercentage', 'dbl', 0),
        ('body_composition', '$.muscleMass', 'dbl', 0), ('body_composition', '$.boneMass', 'dbl', 0),
        ('body_composition', '$.bodyWaterPercentage', 'dbl', 0), ('body_composition', '$.metabolicAge', 'dbl', 0),
        ('body_composition', '$.visceralFatRating', 'dbl', 0)
    ) k(kind, path, typ, scale) ON k.kind = o.kind
    WHERE json_type(o.c) = 'OBJECT'
), obj_numbers AS (
    SELECT fetch_id,
        bool_or(t IS NOT NULL AND t <> 'NULL' AND t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS bad_type,
        bool_or(t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND (
            (typ = 'int' AND (n IS NULL OR n < -2147483648 OR n > 2147483647))
            OR (typ = 'd10' AND (n IS NULL OR abs(n) >= 100000000))
            OR (typ = 'dbl' AND (x IS NULL OR isinf(x))))) AS out_of_range
    FROM obj_fields GROUP BY 1
), parents AS (
    SELECT DISTINCT o.fetch_id FROM objects o, (VALUES ('$.sleepLevels'), ('$.sleepLevels.deep'), ('$.sleepLevels.light'),
                                                        ('$.sleepLevels.rem'), ('$.sleepScores')) p(path)
    WHERE o.kind = 'sleep' AND json_type(o.c) = 'OBJECT'
      AND json_type(o.c, p.path) IS NOT NULL AND json_type(o.c, p.path) NOT IN ('NULL', 'OBJECT')
), obj_reasons AS (
    SELECT o.fetch_id, CAST(NULL AS INTEGER) AS position, o.user_id, o.kind, o.date,
        CASE WHEN json_type(o.c) <> 'OBJECT' OR x.bad_type OR o.fetch_id IN (SELECT fetch_id FROM parents) THEN 'malformed'
             WHEN x.out_of_range THEN 'out_of_range' END AS reason,
        CAST(o.j AS VARCHAR) AS raw
    FROM objects o LEFT JOIN obj_numbers x USING (fetch_id)
), list_reasons AS (
    SELECT fetch_id, CAST(NULL AS INTEGER) AS position, user_id, kind, date, 'malformed' AS reason,
           CASE WHEN j IS NULL THEN payload ELSE CAST(j AS VARCHAR) END AS raw
    FROM f WHERE kind = 'activities' AND (j IS NULL OR json_type(j) <> 'ARRAY')
), invalid AS (
    SELECT fetch_id, CAST(NULL AS INTEGER) AS position, user_id, kind, date, 'malformed' AS reason, payload AS raw
    FROM f WHERE kind <> 'activities' AND j IS NULL
)
SELECT fetch_id, position, user_id, kind, date, reason, raw FROM el_reasons WHERE reason IS NOT NULL
UNION ALL SELECT fetch_id, position, user_id, kind, date, reason, raw FROM obj_reasons WHERE reason IS NOT NULL
UNION ALL SELECT * FROM list_reasons
UNION ALL SELECT * FROM invalid
