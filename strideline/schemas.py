"""Declared schemas of the landing, staging and stored tables.

Every reader uses these instead of inferring a schema, so a column that a
vendor drops or renames never changes a table's shape silently.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: One row per fetch of one payload kind for one user and requested day.
RAW_FETCHES = _schema(
    ("fetch_id", LongType()),
    ("user_id", LongType()),
    ("kind", StringType()),
    ("date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("payload", StringType()),
    ("error", StringType()),
)

#: One row per fetch of an account-level payload (profile, settings, devices).
ACCOUNT_FETCHES = _schema(
    ("fetch_id", LongType()),
    ("user_id", LongType()),
    ("kind", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("payload", StringType()),
    ("error", StringType()),
)

WEARERS = _schema(
    ("user_id", LongType()),
    ("display_name", StringType()),
    ("enrolled_at", TimestampNTZType()),
    ("time_zone", StringType()),
    ("device_model", StringType()),
)

SYNC_SETTINGS = _schema(
    ("setting_id", LongType()),
    ("user_id", LongType()),
    ("sync_enabled", BooleanType()),
    ("sync_frequency", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

#: The stored daily metrics table, one row per user and day.
DAILY_METRICS = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("total_steps", IntegerType()),
    ("total_calories", IntegerType()),
    ("active_calories", IntegerType()),
    ("resting_heart_rate", IntegerType()),
    ("max_heart_rate", IntegerType()),
    ("activities_count", IntegerType()),
    ("total_distance_km", DecimalType(10, 2)),
    ("total_activity_duration_minutes", IntegerType()),
    ("biological_age", DecimalType(5, 2)),
    ("longevity_score", IntegerType()),
    ("processed_at", TimestampNTZType()),
)

METRIC_COLUMNS = [f.name for f in DAILY_METRICS.fields]

#: Columns an upsert replaces on an existing day; the rest are kept.
UPSERT_REPLACED = [
    "resting_heart_rate",
    "activities_count",
    "total_distance_km",
    "total_activity_duration_minutes",
    "biological_age",
    "longevity_score",
    "processed_at",
]

STAGED_ACTIVITIES = _schema(
    ("user_id", LongType()),
    ("activity_id", LongType()),
    ("activity_type", StringType()),
    ("activity_name", StringType()),
    ("start_time", TimestampNTZType()),
    ("duration_seconds", IntegerType()),
    ("distance_meters", DecimalType(10, 2)),
    ("calories", IntegerType()),
    ("avg_heart_rate", IntegerType()),
    ("max_heart_rate", IntegerType()),
    ("avg_speed", DecimalType(10, 3)),
    ("elevation_gain", DecimalType(10, 2)),
    ("extracted_at", TimestampNTZType()),
)

STAGED_HEART_RATE = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("resting_heart_rate", IntegerType()),
    ("min_heart_rate", IntegerType()),
    ("max_heart_rate", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

STAGED_SLEEP = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("total_sleep_seconds", IntegerType()),
    ("deep_sleep_seconds", IntegerType()),
    ("light_sleep_seconds", IntegerType()),
    ("rem_sleep_seconds", IntegerType()),
    ("sleep_score", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

STAGED_DAILY_STATS = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("total_steps", IntegerType()),
    ("total_distance_meters", DecimalType(10, 2)),
    ("total_calories", IntegerType()),
    ("active_calories", IntegerType()),
    ("bmr_calories", IntegerType()),
    ("highly_active_seconds", IntegerType()),
    ("active_seconds", IntegerType()),
    ("sedentary_seconds", IntegerType()),
    ("sleeping_seconds", IntegerType()),
    ("floors_climbed", DoubleType()),
    ("floors_descended", DoubleType()),
    ("intensity_minutes_goal", IntegerType()),
    ("intensity_minutes", IntegerType()),
    ("vigorous_intensity_minutes", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

STAGED_STRESS = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("avg_stress_level", IntegerType()),
    ("max_stress_level", IntegerType()),
    ("stress_duration_seconds", IntegerType()),
    ("rest_stress_duration", IntegerType()),
    ("activity_stress_duration", IntegerType()),
    ("low_stress_duration", IntegerType()),
    ("medium_stress_duration", IntegerType()),
    ("high_stress_duration", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

STAGED_BODY_COMPOSITION = _schema(
    ("user_id", LongType()),
    ("date", DateType()),
    ("weight_kg", DoubleType()),
    ("bmi", DoubleType()),
    ("body_fat_percentage", DoubleType()),
    ("muscle_mass_kg", DoubleType()),
    ("bone_mass_kg", DoubleType()),
    ("body_water_percentage", DoubleType()),
    ("metabolic_age", DoubleType()),
    ("visceral_fat", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

REJECTS = _schema(
    ("fetch_id", LongType()),
    ("position", IntegerType()),
    ("user_id", LongType()),
    ("kind", StringType()),
    ("date", DateType()),
    ("reason", StringType()),
    ("raw", StringType()),
)

#: Payload kinds that feed a staging table.
STAGED_KINDS = ["activities", "heart_rate", "sleep", "daily_stats", "stress", "body_composition"]

#: Kinds that land per requested day but are only bundled, never staged.
BUNDLED_ONLY_KINDS = ["steps", "activity_list"]

#: Account-level kinds.
ACCOUNT_KINDS = ["profile", "user_settings", "devices"]
