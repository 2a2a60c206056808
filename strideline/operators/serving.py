"""Serving views over the stored daily metrics and staged activities.

These are the dashboard's read paths for every user at once: the latest day,
active days, lifetime totals, experience level, sync status, the overview,
rule-based insights, recent activities and chart trends. Per-user results are
aggregations with partial (map-side) aggregation or per-user top-k windows,
so a single very active user never lands whole in one task before reduction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline import schemas
from strideline.operators.metrics import BASE_AGE

#: Overview defaults for a user without usable data.
DEFAULT_SCORE = 80
#: Experience points per activity and per kilometre, and per level.
XP_PER_ACTIVITY = 100
XP_PER_KM = 10
XP_PER_LEVEL = 1000
#: Recent activities shown by default, and the trailing windows of the charts.
RECENT_LIMIT = 10
DETAIL_DAYS = 14
TREND_DAYS = 30


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Each user's stored row with the greatest date, however old, unchanged."""
    rest = [c for c in schemas.METRIC_COLUMNS if c != "user_id"]
    latest = metrics.groupBy("user_id").agg(F.max_by(F.struct(*rest), F.col("date")).alias("m"))
    return latest.select("user_id", "m.*")


def active_days(metrics: DataFrame) -> DataFrame:
    """Per user, the stored days with at least one activity (not a consecutive streak)."""
    return metrics.groupBy("user_id").agg(F.count_if(F.col("activities_count") > 0).alias("streak_days"))


def lifetime_totals(metrics: DataFrame) -> DataFrame:
    """Per user, the sums of daily activity counts and of the stored, already rounded kilometres."""
    return metrics.groupBy("user_id").agg(
        F.sum("activities_count").cast("bigint").alias("total_activities"),
        F.sum("total_distance_km").cast("decimal(20,2)").alias("total_km"),
    )


def xp_of(total_activities: Column, total_km: Column) -> Column:
    """Experience points: ``trunc(100 * activities + 10 * km)``, NULL sums as 0."""
    acts = F.coalesce(total_activities, F.lit(0)).cast("decimal(30,2)")
    km = F.coalesce(total_km, F.lit(0)).cast("decimal(30,2)")
    points = acts * F.lit(XP_PER_ACTIVITY) + km * F.lit(XP_PER_KM)
    return F.when(points >= 0, F.floor(points)).otherwise(F.ceil(points)).cast("bigint")


def level_of(xp: Column) -> Column:
    """Level: ``max(1, xp div 1000)``, so level 2 starts at 2,000 points."""
    return F.greatest(F.lit(1).cast("bigint"), (xp / F.lit(XP_PER_LEVEL)).cast("bigint"))


def xp_level(metrics: DataFrame) -> DataFrame:
    """Experience points and level per user from lifetime totals."""
    totals = lifetime_totals(metrics)
    xp = xp_of(F.col("total_activities"), F.col("total_km"))
    return totals.select("user_id", xp.alias("xp")).select("user_id", "xp", level_of(F.col("xp")).alias("level"))


def sync_status(metrics: DataFrame, wearers: DataFrame) -> DataFrame:
    """Per wearer: time of the last processed metrics, stored days, and ``active`` or ``pending``."""
    per_user = metrics.groupBy("user_id").agg(
        F.max("processed_at").alias("last_sync"), F.count("date").alias("total_days")
    )
    users = wearers.select("user_id").distinct()
    joined = users.join(per_user, "user_id", "left")
    days = F.coalesce("total_days", F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        "last_sync",
        days.alias("total_days"),
        F.when(days > 0, F.lit("active")).otherwise(F.lit("pending")).alias("status"),
    )


def overview_facts(metrics: DataFrame) -> DataFrame:
    """Everything the overview needs from the store, in a single aggregation per user."""
    latest = F.struct("biological_age", "longevity_score")
    return metrics.groupBy("user_id").agg(
        F.max_by(latest, F.col("date")).alias("latest"),
        F.count_if(F.col("activities_count") > 0).alias("streak_days"),
        F.sum("activities_count").cast("bigint").alias("total_activities"),
        F.sum("total_distance_km").alias("total_km"),
    )


def overview_from_facts(facts: DataFrame, age=BASE_AGE) -> DataFrame:
    """The overview fields from :func:`overview_facts` rows (missing facts give the defaults)."""
    # Velocity and years gained are exact decimal differences of the stored
    # age, turned into doubles only at the end.
    a = F.col("latest.biological_age")
    s = F.col("latest.longevity_score")
    known = a.isNotNull() & (a != 0)
    base = F.lit(age).cast("decimal(10,2)")
    xp = xp_of(F.col("total_activities"), F.col("total_km"))
    return facts.select(
        "user_id",
        F.when(known, a.cast("double")).otherwise(F.lit(float(BASE_AGE))).alias("current_bio_age"),
        F.when(known, ((a - base) / base).cast("double")).otherwise(F.lit(0.0)).alias("aging_velocity"),
        F.when(s.isNotNull() & (s != 0), s).otherwise(F.lit(DEFAULT_SCORE)).cast("int").alias("longevity_score"),
        F.when(known, (base - a).cast("double")).otherwise(F.lit(0.0)).alias("years_gained"),
        F.coalesce("streak_days", F.lit(0)).cast("bigint").alias("streak_days"),
        level_of(xp).alias("level"),
        xp.alias("xp"),
    )


def dashboard_overview(metrics: DataFrame, wearers: DataFrame, age=BASE_AGE) -> DataFrame:
    """Per wearer: current biological age, aging velocity, score, years gained, active days, XP and level."""
    users = wearers.select("user_id").distinct()
    facts = users.join(overview_facts(metrics), "user_id", "left")
    return overview_from_facts(facts, age)


def status_labels(overview: DataFrame) -> DataFrame:
    """Dashboard labels: score tier, aging direction, and aging velocity as a percentage."""
    return overview.select(
        "user_id",
        F.when(F.col("longevity_score") >= 90, F.lit("ELITE STATUS")).otherwise(F.lit("OPTIMIZING")).alias("score_tier"),
        F.when(F.col("aging_velocity") < 0, F.lit("AGING SLOWER")).otherwise(F.lit("AGING FASTER")).alias("direction"),
        (F.col("aging_velocity") * F.lit(100.0)).alias("velocity_percent"),
    )


# -------------------------------------------------------------------- insights

#: The five insight rules: order, type, title, impact and icon, as the dashboard shows them.
INSIGHT_RULES = [
    (1, "achievement", "Elite Cardiovascular Fitness", "+2.5 years life expectancy", "❤️"),
    (2, "success", "Biological Age Advantage", None, "🧬"),
    (3, "success", "Active Lifestyle", "+1.2 years life expectancy", "🏃"),
    (4, "achievement", "Longevity Master", "Maximum optimization achieved", "🏆"),
    (5, "recommendation", "Start Your Journey", "Begin optimization", "🚀"),
]

#: Resting rate at or below which rule 1 fires; score at or above which rule 4 fires.
ELITE_RESTING_RATE = 55
MASTER_SCORE = 90


def _one_decimal(x: Column) -> Column:
    return F.format_string("%.1f", F.round(x, 1).cast("double"))


def insights_from_latest(latest: DataFrame, age=BASE_AGE) -> DataFrame:
    """Insight rows from one row per user of latest values (``r``, ``a``, ``n``, ``s``; NULL when absent)."""
    r, a, n, s = F.col("r"), F.col("a"), F.col("n"), F.col("s")
    gained = F.lit(age).cast("decimal(10,2)") - a
    fired = [
        (r.isNotNull() & (r != 0) & (r <= ELITE_RESTING_RATE),
         F.concat(F.lit("Resting heart rate of "), r.cast("string"), F.lit(" bpm points to excellent cardiovascular fitness.")),
         None),
        (a.isNotNull() & (a != 0) & (a < F.lit(age)),
         F.concat(F.lit("Biological age of "), _one_decimal(a), F.lit(" is below your calendar age.")),
         F.concat(F.lit("+"), _one_decimal(gained), F.lit(" years gained"))),
        (n.isNotNull() & (n > 0),
         F.concat(F.lit("You logged "), n.cast("string"), F.lit(" activities on your latest day.")),
         None),
        (s.isNotNull() & (s >= MASTER_SCORE),
         F.concat(F.lit("Longevity score of "), s.cast("string"), F.lit("/100 is among the best.")),
         None),
    ]
    entries = []
    for (order, kind, title, impact, icon), (cond, message, dynamic_impact) in zip(INSIGHT_RULES, fired):
        entry = F.struct(
            F.lit(order).alias("rule_order"),
            F.lit(kind).alias("type"),
            F.lit(title).alias("title"),
            message.alias("message"),
            (dynamic_impact if impact is None else F.lit(impact)).alias("impact"),
            F.lit(icon).alias("icon"),
        )
        entries.append(F.when(F.coalesce(cond, F.lit(False)), entry))
    order, kind, title, impact, icon = INSIGHT_RULES[4]
    fallback = F.struct(
        F.lit(order).alias("rule_order"),
        F.lit(kind).alias("type"),
        F.lit(title).alias("title"),
        F.lit("Sync your wearable to start tracking your longevity metrics.").alias("message"),
        F.lit(impact).alias("impact"),
        F.lit(icon).alias("icon"),
    )
    fired_rules = F.array_compact(F.array(*entries))
    rules = F.when(F.size(fired_rules) > 0, fired_rules).otherwise(F.array(fallback))
    return latest.select("user_id", F.inline(rules))


def health_insights(metrics: DataFrame, wearers: DataFrame, age=BASE_AGE) -> DataFrame:
    """Rule-based insights per wearer from the latest stored day; every wearer gets at least one row."""
    latest = metrics.groupBy("user_id").agg(
        F.max_by(F.struct("resting_heart_rate", "biological_age", "activities_count", "longevity_score"), F.col("date")).alias("m")
    )
    users = wearers.select("user_id").distinct()
    joined = users.join(latest, "user_id", "left").select(
        "user_id",
        F.col("m.resting_heart_rate").alias("r"),
        F.col("m.biological_age").alias("a"),
        F.col("m.activities_count").alias("n"),
        F.col("m.longevity_score").alias("s"),
    )
    return insights_from_latest(joined, age)


def insight_rule_counts(insights: DataFrame) -> DataFrame:
    """How many distinct wearers fire each of the five rules; every rule appears, 0 if none."""
    spark = insights.sparkSession
    rules = spark.createDataFrame([(o, k, t) for o, k, t, _, _ in INSIGHT_RULES], "rule_order int, type string, title string")
    counts = insights.groupBy("rule_order").agg(F.count_distinct("user_id").alias("users"))
    joined = F.broadcast(rules).join(counts, "rule_order", "left")
    return joined.select("rule_order", "type", "title", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


# ------------------------------------------------------------------ activities


def activity_display(activities: DataFrame) -> list[Column]:
    """Staged activity columns in display shape: defaults for missing values, ISO start text, minutes and km."""
    dur = F.col("duration_seconds")
    dist = F.col("distance_meters")
    return [
        F.when(F.col("activity_type").isNull() | (F.col("activity_type") == ""), F.lit("unknown"))
        .otherwise(F.col("activity_type")).alias("activity_type"),
        F.when(F.col("activity_name").isNull() | (F.col("activity_name") == ""), F.lit("Activity"))
        .otherwise(F.col("activity_name")).alias("activity_name"),
        F.coalesce(F.translate(F.substring(F.col("start_time").cast("string"), 1, 19), " ", "T"), F.lit("")).alias("start_time"),
        F.when(dur.isNull() | (dur == 0), F.lit(0.0)).otherwise(dur.cast("double") / F.lit(60.0)).alias("duration_minutes"),
        F.when(dist.isNull() | (dist == 0), F.lit(0.0)).otherwise((dist / F.lit(1000)).cast("double")).alias("distance_km"),
        F.coalesce("calories", F.lit(0)).alias("calories"),
        F.coalesce("avg_heart_rate", F.lit(0)).alias("avg_heart_rate"),
        F.coalesce("max_heart_rate", F.lit(0)).alias("max_heart_rate"),
    ]


def _newest_first(activities: DataFrame) -> DataFrame:
    """``activities`` with their ``rank`` among the user's, from 1 for the newest."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("start_time").desc_nulls_first(),
        F.col("activity_id").desc_nulls_last(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("activity_name").asc_nulls_last(),
    )
    return activities.select("*", F.row_number().over(w).alias("rank"))


def recent_activities(activities: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Per user, the newest staged activities in display shape, ranked 1 to ``limit``.

    Newest first with NULL starts first, then larger ids (NULL ids last), later
    extraction and name. The rank filter becomes a per-user group limit that is
    also applied before the shuffle.
    """
    ranked = _newest_first(activities).where(F.col("rank") <= limit)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), *activity_display(ranked))


def trailing_window(as_of, days: int) -> tuple[dt.date, dt.date] | None:
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if days <= 0:
        return None
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def _started_within(activities: DataFrame, as_of, days: int) -> DataFrame:
    window = trailing_window(as_of, days)
    return activities.where(F.to_date("start_time").between(*map(F.lit, window)) if window else F.lit(False))


def detailed_activities(activities: DataFrame, as_of, days: int = DETAIL_DAYS) -> DataFrame:
    """Staged activities that started in ``[as_of - days, as_of - 1]``, in display shape."""
    chosen = _started_within(activities, as_of, days)
    return chosen.select("user_id", "activity_id", *activity_display(chosen))


def activity_log(activities: DataFrame, as_of, days: int = DETAIL_DAYS) -> DataFrame:
    """The activities of :func:`detailed_activities` with their ``rank``, ordered like the recent ones."""
    ranked = _newest_first(_started_within(activities, as_of, days))
    return ranked.select("user_id", "rank", *activity_display(ranked))


TREND_FIELDS = ["resting_heart_rate", "total_steps", "total_calories", "activities_count", "biological_age", "longevity_score"]


def health_trends(metrics: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    """Per user, seven index-aligned arrays of stored metrics in ``[as_of - days, as_of - 1]``, ascending by date.

    A user has at most one row per day, so each array holds at most ``days`` elements.
    """
    window = trailing_window(as_of, days)
    chosen = metrics.where(F.lit(False)) if window is None else metrics.where(F.col("date").between(F.lit(window[0]), F.lit(window[1])))
    point = F.struct(
        "date",
        "resting_heart_rate",
        "total_steps",
        "total_calories",
        "activities_count",
        F.col("biological_age").cast("double").alias("biological_age"),
        "longevity_score",
    )
    per_user = chosen.groupBy("user_id").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return per_user.select(
        "user_id",
        F.col("points.date").alias("dates"),
        *[F.col(f"points.{name}").alias(name) for name in TREND_FIELDS],
    )


def trend_points(trends: DataFrame) -> DataFrame:
    """The trend arrays zipped back into one chart point per user and date."""
    zipped = F.arrays_zip(F.col("dates").alias("date"), *[F.col(n).alias(n) for n in TREND_FIELDS])
    return trends.select("user_id", F.inline(zipped))
