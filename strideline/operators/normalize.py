"""Typed staging rows from landed payloads.

Each normaliser is one Spark job over the whole landing table: parse the
payload text once into a variant, look up the vendor keys, coerce them to the
declared column types, and either keep the row or reject it with a reason.
Rejected rows are not dropped silently: :func:`conform_rejects` lists them.

Rules shared by every kind:

* only fetches without an error are read; the row's ``date`` is the
  requested day and ``extracted_at`` the fetch time;
* a key that is missing takes its default (NULL unless stated), while an
  explicit JSON ``null`` stays NULL;
* numbers round half away from zero to the column's scale; a value that is
  not a number, or that does not fit the column, rejects the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.functions.coerce import (
    MALFORMED,
    TOO_LONG,
    Field,
    any_problem_sql,
    bigint_field,
    decimal_field,
    double_field,
    first_problem_sql,
    int_field,
    problem_column,
    text_field,
    timestamp_field,
    with_typed_fields,
)
from strideline.functions.fence import fence
from strideline.functions.json import as_array, parse_json

#: Activity text limits, in characters (code points).
ACTIVITY_TYPE_MAX = 50
ACTIVITY_NAME_MAX = 255

_KEYS = ["fetch_id", "user_id", "date"]

#: Every payload kind landed per requested day.
KNOWN_KINDS = ["activities", "heart_rate", "sleep", "daily_stats", "stress", "body_composition", "steps", "activity_list"]

#: Heart-rate payload keys and their columns.
HEART_RATE_FIELDS = [
    int_field("restingHeartRate", "resting_heart_rate"),
    int_field("minHeartRate", "min_heart_rate"),
    int_field("maxHeartRate", "max_heart_rate"),
]

#: Daily-stats payload keys and their columns (all fourteen measures are kept).
DAILY_STATS_FIELDS = [
    int_field("totalSteps", "total_steps"),
    decimal_field("totalDistance", "total_distance_meters", 10, 2),
    int_field("totalKilocalories", "total_calories"),
    int_field("activeKilocalories", "active_calories"),
    int_field("bmrKilocalories", "bmr_calories"),
    int_field("highlyActiveSeconds", "highly_active_seconds"),
    int_field("activeSeconds", "active_seconds"),
    int_field("sedentarySeconds", "sedentary_seconds"),
    int_field("sleepingSeconds", "sleeping_seconds"),
    double_field("floorsAscended", "floors_climbed"),
    double_field("floorsDescended", "floors_descended"),
    int_field("intensityMinutesGoal", "intensity_minutes_goal"),
    int_field("moderateIntensityMinutes", "intensity_minutes"),
    int_field("vigorousIntensityMinutes", "vigorous_intensity_minutes"),
]

#: Stress payload keys and their columns; the intraday series is ignored.
STRESS_FIELDS = [
    int_field("averageStressLevel", "avg_stress_level"),
    int_field("maxStressLevel", "max_stress_level"),
    int_field("stressDuration", "stress_duration_seconds"),
    int_field("restStressDuration", "rest_stress_duration"),
    int_field("activityStressDuration", "activity_stress_duration"),
    int_field("lowStressDuration", "low_stress_duration"),
    int_field("mediumStressDuration", "medium_stress_duration"),
    int_field("highStressDuration", "high_stress_duration"),
]

#: Body-composition payload keys and their columns, renamed without unit conversion.
BODY_COMPOSITION_FIELDS = [
    double_field("weight", "weight_kg"),
    double_field("bmi", "bmi"),
    double_field("bodyFatPercentage", "body_fat_percentage"),
    double_field("muscleMass", "muscle_mass_kg"),
    double_field("boneMass", "bone_mass_kg"),
    double_field("bodyWaterPercentage", "body_water_percentage"),
    double_field("metabolicAge", "metabolic_age"),
    double_field("visceralFatRating", "visceral_fat"),
]

#: Sleep paths and their columns; the value counted is the object or a list's first element.
SLEEP_FIELDS = [
    int_field("sleepTimeSeconds", "total_sleep_seconds"),
    int_field("sleepLevels.deep.seconds", "deep_sleep_seconds"),
    int_field("sleepLevels.light.seconds", "light_sleep_seconds"),
    int_field("sleepLevels.rem.seconds", "rem_sleep_seconds"),
    int_field("sleepScores.overall", "sleep_score"),
]

#: Sleep parents that must be objects when present and not null.
SLEEP_PARENTS = ["sleepLevels", "sleepLevels.deep", "sleepLevels.light", "sleepLevels.rem", "sleepScores"]

#: Activity keys and their columns, with the defaults for missing keys.
ACTIVITY_FIELDS = [
    bigint_field("activityId", "activity_id"),
    text_field("activityName", "activity_name", "Activity"),
    timestamp_field("startTimeLocal", "start_time"),
    int_field("duration", "duration_seconds", 0),
    decimal_field("distance", "distance_meters", 10, 2, 0),
    int_field("calories", "calories", 0),
    int_field("averageHR", "avg_heart_rate"),
    int_field("maxHR", "max_heart_rate"),
    decimal_field("averageSpeed", "avg_speed", 10, 3, 0),
    decimal_field("elevationGain", "elevation_gain", 10, 2, 0),
]

ACTIVITY_COLUMNS = [
    "activity_id",
    "activity_type",
    "activity_name",
    "start_time",
    "duration_seconds",
    "distance_meters",
    "calories",
    "avg_heart_rate",
    "max_heart_rate",
    "avg_speed",
    "elevation_gain",
]


def _is_object(v: str) -> str:
    return f"try_variant_get({v}, '$', 'struct<>') IS NOT NULL"


def _is_empty_object(v: str) -> str:
    return f"size(try_variant_get({v}, '$', 'map<string,variant>')) = 0"


def is_empty_json_sql(v: str) -> str:
    """SQL for JSON ``null``, ``{}`` or ``[]``."""
    return f"(is_variant_null({v}) OR {_is_empty_object(v)} OR size(try_variant_get({v}, '$', 'array<variant>')) = 0)"


def is_empty_json(v: Column) -> Column:
    """JSON ``null``, ``{}`` or ``[]``."""
    return F.is_variant_null(v) | (F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0) | (F.size(as_array(v)) == 0)


def successful_fetches(raw: DataFrame, kind: str, dedup: bool = True) -> DataFrame:
    """Fetches of ``kind`` without an error, the payload parsed (``v`` is SQL NULL when not valid JSON)."""
    rows = raw.where((F.col("kind") == kind) & F.col("error").isNull())
    if dedup:
        rows = rows.dropDuplicates(["fetch_id"])
    parsed = rows.select(
        *_KEYS,
        "kind",
        F.col("fetched_at").alias("extracted_at"),
        "payload",
        parse_json(F.col("payload")).alias("v"),
    )
    return fence(parsed, ["v"])


# ---------------------------------------------------------------- object kinds


@dataclass(frozen=True)
class ObjectKind:
    """How one object-shaped payload kind becomes a typed row.

    The SQL it gives reads the columns ``v``, the payload, and ``counted``, the
    value that counts: the payload itself or, with ``unwrap_list``, a list's
    first element.
    """

    kind: str
    fields: Sequence[Field]
    unwrap_list: bool = False
    parents: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def counted_sql(self) -> str:
        if not self.unwrap_list:
            return "v"
        return "CASE WHEN try_variant_get(v, '$', 'array<variant>') IS NOT NULL THEN try_variant_get(v, '$[0]', 'variant') ELSE v END"

    @property
    def empty_sql(self) -> str:
        """True for a payload that yields nothing without being wrong."""
        if not self.unwrap_list:
            return f"(is_variant_null(v) OR {_is_empty_object('v')})"
        return f"({is_empty_json_sql('v')} OR is_variant_null(try_variant_get(v, '$[0]', 'variant')) OR {is_empty_json_sql('counted')})"

    @property
    def misshapen_sql(self) -> list[str]:
        """One test for the value and each parent: true where an object is due and something else stands."""
        nodes = [f"try_variant_get(counted, '$.{parent}', 'variant')" for parent in self.parents]
        return [f"NOT {_is_object('counted')}", *[f"({n} IS NOT NULL AND NOT is_variant_null({n}) AND NOT {_is_object(n)})" for n in nodes]]


HEART_RATE = ObjectKind("heart_rate", HEART_RATE_FIELDS)
SLEEP = ObjectKind("sleep", SLEEP_FIELDS, unwrap_list=True, parents=SLEEP_PARENTS)
DAILY_STATS = ObjectKind("daily_stats", DAILY_STATS_FIELDS)
STRESS = ObjectKind("stress", STRESS_FIELDS)
BODY_COMPOSITION = ObjectKind("body_composition", BODY_COMPOSITION_FIELDS)

OBJECT_KINDS = [HEART_RATE, SLEEP, DAILY_STATS, STRESS, BODY_COMPOSITION]


def typed_payloads(raw: DataFrame, spec: ObjectKind, dedup: bool = True) -> DataFrame:
    """Every successful fetch of an object kind with its typed columns, ``problem`` and ``yields``.

    ``yields`` is true when the payload makes a staging row; ``problem`` is
    the rejection reason of a payload that cannot be staged, NULL otherwise.
    Empty payloads (JSON ``null``, ``{}``, an empty list) yield nothing and are
    not rejected; other values that are not objects are ``malformed``.
    """
    fetches = successful_fetches(raw, spec.kind, dedup)
    fetches = fetches.selectExpr("*", f"{spec.counted_sql} AS counted")
    fetches = fetches.selectExpr("*", f"coalesce(v IS NOT NULL AND {spec.empty_sql}, false) AS empty")
    typed = with_typed_fields(fetches, "counted", spec.fields)
    problems = [f"`{problem_column(f)}`" for f in spec.fields]
    shape = f"CASE WHEN v IS NULL OR {' OR '.join(spec.misshapen_sql)} THEN '{MALFORMED}' END"
    problem = f"CASE WHEN NOT empty THEN coalesce({shape}, {first_problem_sql(problems)}) END"
    typed = typed.selectExpr("*", f"{problem} AS problem")
    typed = typed.selectExpr(
        *_KEYS, "kind", "extracted_at", "payload", "v", *spec.columns, "problem", "(problem IS NULL AND NOT empty) AS yields"
    )
    return fence(typed, ["v", *spec.columns, "problem", "yields"])


def _normalized(raw: DataFrame, spec: ObjectKind, dedup: bool) -> DataFrame:
    # Copies of a fetch are identical, so they are dropped after typing, on
    # the narrow typed rows, instead of shuffling whole payloads first.
    typed = typed_payloads(raw, spec, dedup=False).where("yields")
    rows = typed.select(*_KEYS, *spec.columns, "extracted_at")
    return rows.dropDuplicates(["fetch_id"]) if dedup else rows


def normalize_heart_rate(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """One typed row of resting, minimum and maximum rate per heart-rate payload."""
    return _normalized(raw, HEART_RATE, dedup)


def normalize_sleep(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Total, deep, light and REM seconds and the score per sleep payload (a list counts its first element)."""
    return _normalized(raw, SLEEP, dedup)


def normalize_daily_stats(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Fourteen typed daily measures per daily-stats payload."""
    return _normalized(raw, DAILY_STATS, dedup)


def normalize_stress(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Average and maximum stress level and six durations per stress payload."""
    return _normalized(raw, STRESS, dedup)


def normalize_body_composition(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Eight body-composition measures per payload, renamed without unit conversion."""
    return _normalized(raw, BODY_COMPOSITION, dedup)


# ------------------------------------------------------------------ activities


def activity_payloads(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Successful activities fetches with ``elements`` (their list) and a payload-level problem.

    A payload that is not valid JSON, or valid JSON that is not a list, is
    rejected whole as ``malformed``.
    """
    fetches = successful_fetches(raw, "activities", dedup)
    elements = as_array(F.col("v"))
    return fetches.select(
        "*",
        elements.alias("elements"),
        F.when(elements.isNull(), F.lit(MALFORMED)).alias("problem"),
    )


def element_problems(items: DataFrame, source: str) -> DataFrame:
    """Add the typed activity columns and ``problem`` (NULL when accepted) for the element in ``source``."""
    el = f"`{source}`"
    items = items.selectExpr(
        "*",
        f"try_variant_get({el}, '$.activityType', 'variant') AS atype",
        f"try_variant_get({el}, '$', 'struct<>') IS NOT NULL AS el_is_object",
    )
    items = items.selectExpr(
        "*",
        "try_variant_get(atype, '$.typeKey', 'variant') AS type_key",
        "try_variant_get(atype, '$', 'struct<>') IS NOT NULL AS atype_is_object",
    )
    typed = with_typed_fields(items, source, ACTIVITY_FIELDS)
    typed = typed.selectExpr(
        "*",
        "CASE WHEN atype IS NULL OR type_key IS NULL THEN 'unknown' WHEN is_variant_null(type_key) THEN CAST(NULL AS string) "
        "ELSE try_variant_get(type_key, '$', 'string') END AS activity_type",
    )
    type_problem = f"CASE WHEN atype IS NOT NULL AND NOT atype_is_object THEN '{MALFORMED}' END"
    too_long = (
        f"CASE WHEN length(activity_type) > {ACTIVITY_TYPE_MAX} OR length(activity_name) > {ACTIVITY_NAME_MAX} "
        f"THEN '{TOO_LONG}' END"
    )
    problems = [type_problem, *[f"`{problem_column(f)}`" for f in ACTIVITY_FIELDS], too_long]
    problem = f"CASE WHEN NOT el_is_object THEN '{MALFORMED}' ELSE {first_problem_sql(problems)} END"
    internal = {"atype", "el_is_object", "type_key", "atype_is_object", *[problem_column(f) for f in ACTIVITY_FIELDS]}
    keep = [f"`{c}`" for c in typed.columns if c not in internal]
    typed = typed.selectExpr(*keep, f"{problem} AS problem")
    return fence(typed, [*ACTIVITY_COLUMNS, "problem"])


def rejected_element_sql(el: str) -> str:
    """SQL that is true when the activities element ``el`` cannot be staged; agrees with :func:`element_problems`."""
    kind = f"try_variant_get({el}, '$.activityType', 'variant')"
    too_long = lambda path, most: f"coalesce(length(try_variant_get({el}, '$.{path}', 'string')) > {most}, false)"
    return (
        f"(NOT {_is_object(el)} OR ({kind} IS NOT NULL AND NOT {_is_object(kind)}) OR {any_problem_sql(el, ACTIVITY_FIELDS)} "
        f"OR {too_long('activityType.typeKey', ACTIVITY_TYPE_MAX)} OR {too_long('activityName', ACTIVITY_NAME_MAX)})"
    )


def typed_activity_elements(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Every element of every activities list, typed, with ``problem`` NULL when it is accepted.

    ``position`` is the 0-based index in the list and ``raw`` the element's JSON.
    """
    lists = activity_payloads(raw, dedup).where(F.col("elements").isNotNull())
    exploded = lists.select(*_KEYS, "kind", "extracted_at", F.posexplode("elements").alias("position", "el"))
    typed = element_problems(exploded, "el")
    return typed.select(
        *_KEYS,
        F.col("position").cast("int").alias("position"),
        "kind",
        "extracted_at",
        F.to_json(F.col("el")).alias("raw"),
        *ACTIVITY_COLUMNS,
        "problem",
    )


def normalize_activities(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """One typed row per accepted element of every activities list."""
    typed = typed_activity_elements(raw, dedup=False).where(F.col("problem").isNull())
    rows = typed.select("fetch_id", "position", "user_id", "date", *ACTIVITY_COLUMNS, "extracted_at")
    return rows.dropDuplicates(["fetch_id", "position"]) if dedup else rows


# --------------------------------------------------------------------- rejects

REJECT_COLUMNS = ["fetch_id", "position", "user_id", "kind", "date", "reason", "raw"]


def conform_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: every activities element and whole payload that typed staging rejects, with its reason.

    Whole payloads have a NULL ``position``; invalid JSON keeps its text
    verbatim, everything else its JSON.
    """
    no_position = F.lit(None).cast("int").alias("position")
    payload_raw = F.when(F.col("v").isNull(), F.col("payload")).otherwise(F.to_json(F.col("v"))).alias("raw")
    elements = (
        typed_activity_elements(raw, dedup=False)
        .where(F.col("problem").isNotNull())
        .select(*_KEYS, "position", "kind", F.col("problem").alias("reason"), "raw")
    )
    parts = [elements.select(*REJECT_COLUMNS)]
    lists = activity_payloads(raw, dedup=False).where(F.col("problem").isNotNull())
    parts.append(lists.select(*_KEYS, no_position, "kind", F.col("problem").alias("reason"), payload_raw).select(*REJECT_COLUMNS))
    for spec in OBJECT_KINDS:
        rejected = typed_payloads(raw, spec, dedup=False).where(F.col("problem").isNotNull())
        parts.append(
            rejected.select(*_KEYS, no_position, "kind", F.col("problem").alias("reason"), payload_raw).select(*REJECT_COLUMNS)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Copies of a fetch give identical rejects; drop them on the narrow rows.
    return out.dropDuplicates(["fetch_id", "position"])
