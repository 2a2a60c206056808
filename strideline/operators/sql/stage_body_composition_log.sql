-- uses: normalize_body_composition
-- One row per (user_id, date, extracted_at): the smallest fetch_id's values.
SELECT user_id, date, weight_kg, bmi, body_fat_percentage, muscle_mass_kg, bone_mass_kg, body_water_percentage, metabolic_age, visceral_fat, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date, extracted_at ORDER BY fetch_id) AS rn
    FROM normalize_body_composition
) WHERE rn = 1
