-- One row per distinct successful body-composition fetch whose payload is a non-empty JSON object;
-- values are numbers taken unchanged, and any non-number value rejects the payload.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'body_composition' AND error IS NULL
), obj AS (
    SELECT * FROM f WHERE json_type(j) = 'OBJECT' AND json_keys(j) <> []
), vals AS (
    SELECT o.fetch_id, k.col, json_type(o.j, '$.' || k.key) AS t, json_extract_string(o.j, '$.' || k.key) AS s
    FROM obj o, (VALUES
        ('weight', 'weight_kg'), ('bmi', 'bmi'), ('bodyFatPercentage', 'body_fat_percentage'),
        ('muscleMass', 'muscle_mass_kg'), ('boneMass', 'bone_mass_kg'), ('bodyWaterPercentage', 'body_water_percentage'),
        ('metabolicAge', 'metabolic_age'), ('visceralFatRating', 'visceral_fat')) k(key, col)
), typed AS (
    SELECT fetch_id, col, t, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(s AS DOUBLE) END AS x
    FROM vals
), bad AS (
    SELECT DISTINCT fetch_id FROM typed WHERE t IS NOT NULL AND t <> 'NULL' AND (x IS NULL OR isinf(x))
)
SELECT o.fetch_id, o.user_id, o.date,
       max(CASE WHEN col = 'weight_kg' THEN x END) AS weight_kg,
       max(CASE WHEN col = 'bmi' THEN x END) AS bmi,
       max(CASE WHEN col = 'body_fat_percentage' THEN x END) AS body_fat_percentage,
       max(CASE WHEN col = 'muscle_mass_kg' THEN x END) AS muscle_mass_kg,
       max(CASE WHEN col = 'bone_mass_kg' THEN x END) AS bone_mass_kg,
       max(CASE WHEN col = 'body_water_percentage' THEN x END) AS body_water_percentage,
       max(CASE WHEN col = 'metabolic_age' THEN x END) AS metabolic_age,
       max(CASE WHEN col = 'visceral_fat' THEN x END) AS visceral_fat,
       o.fetched_at AS extracted_at
FROM obj o JOIN typed USING (fetch_id)
WHERE o.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY o.fetch_id, o.user_id, o.date, o.fetched_at
