-- From each user's latest recent-activity list that is valid JSON, the first ten object entries as twelve fields.
WITH lists AS (
    SELECT * FROM (
        SELECT user_id, try(json(payload)) AS j,
               row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM raw_fetches
        WHERE kind = 'activity_list' AND error IS NULL AND json_type(try(json(payload))) = 'ARRAY'
    ) WHERE rn = 1
), items AS (
    SELECT l.user_id, CAST(e.key AS INTEGER) AS position, e.value AS v FROM lists l, json_each(l.j) e
    WHERE CAST(e.key AS INTEGER) < 10 AND json_type(e.value) = 'OBJECT'
)
SELECT user_id, position,
    CASE WHEN json_type(v, '$.activityId') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(round(try_cast(json_extract_string(v, '$.activityId') AS DECIMAL(38, 10)), 0) AS BIGINT) END AS id,
    CASE WHEN json_type(v, '$.activityName') <> 'NULL' THEN json_extract_string(v, '$.activityName') END AS name,
    CASE WHEN json_type(v, '$.activityType') = 'OBJECT' AND json_type(v, '$.activityType.typeKey') <> 'NULL' THEN json_extract_string(v, '$.activityType.typeKey') END AS type,
    CASE WHEN json_type(v, '$.startTimeLocal') <> 'NULL' THEN json_extract_string(v, '$.startTimeLocal') END AS start_time,
    CASE WHEN json_type(v, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.duration') AS DOUBLE) END AS duration,
    CASE WHEN json_type(v, '$.distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.distance') AS DOUBLE) END AS distance,
    CASE WHEN json_type(v, '$.calories') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.calories') AS DOUBLE) END AS calories,
    CASE WHEN json_type(v, '$.averageHR') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.averageHR') AS DOUBLE) END AS avg_heart_rate,
    CASE WHEN json_type(v, '$.maxHR') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.maxHR') AS DOUBLE) END AS max_heart_rate,
    CASE WHEN json_type(v, '$.elevationGain') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.elevationGain') AS DOUBLE) END AS elevation_gain,
    CASE WHEN json_type(v, '$.averageSpeed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.averageSpeed') AS DOUBLE) END AS avg_speed,
    CASE WHEN json_type(v, '$.maxSpeed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(v, '$.maxSpeed') AS DOUBLE) END AS max_speed
FROM items
