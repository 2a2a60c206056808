-- uses: biological_age
-- floor(clamp(100 - 2 * |age - 22|, 70, 100)).
SELECT user_id, date,
       CAST(floor(least(100, greatest(70, 100 - 2 * abs(biological_age - 22)))) AS INTEGER) AS longevity_score
FROM biological_age
