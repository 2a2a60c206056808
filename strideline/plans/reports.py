"""Read-only jobs over a folder of tables.

Every job takes ``(spark, root)``, where ``root`` holds ``raw_fetches``,
``account_fetches``, ``wearers``, ``sync_settings`` and
``daily_metrics_store``, and returns a lazy DataFrame. Time parameters default
to fixed instants so that runs are reproducible; pass your own to score as of
another moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strideline.operators import analysis, bundles, cohorts, digests, drift, episodes, levels, metrics, normalize, outcomes, planning, predictions, quality, serving, settings, staging, sync_report, training, upsert
from strideline.plans import tables
from strideline.sources import calendar, landing, stored

#: Processing time stamped on computed rows unless another is given.
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
#: When the next scheduled sync is planned for.
NEXT_SYNC = dt.datetime(2025, 1, 1, 6, 0, 0)
#: Reference day for trailing windows over landed data (the day after the last requested day).
AS_OF = dt.date(2025, 1, 1)
#: Reference day for trailing windows over the stored metrics (the day after the last stored day).
STORE_AS_OF = dt.date(2024, 10, 1)
#: Target day of the export snapshot.
SNAPSHOT_DAY = dt.date(2024, 6, 1)
#: Requested-date range used when loading or bundling a range of days.
RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 12, 31)


# -------------------------------------------------------------- landing reads

def read_payloads(spark: SparkSession, root: str, kinds=None, start=RANGE_START, end=RANGE_END) -> DataFrame:
    kinds = ["activities", "heart_rate", "sleep", "daily_stats", "stress", "body_composition", "steps", "activity_list"] if kinds is None else kinds
    return landing.read_payloads(spark, tables.table_path(root, "raw_fetches"), kinds, start, end)


def read_stored_table(spark: SparkSession, root: str) -> DataFrame:
    return stored.read_stored_metrics(spark, tables.table_path(root, "daily_metrics_store"))


def backfill_dates(spark: SparkSession, root: str, as_of=AS_OF, days: int = calendar.DEFAULT_BACKFILL_DAYS) -> DataFrame:
    return calendar.backfill_dates(tables.wearers(spark, root), as_of, days)


# -------------------------------------------------------------- normalising

def payload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.payload_outcomes(tables.raw_fetches(spark, root))


def normalize_activities(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_activities(tables.raw_fetches(spark, root))


def normalize_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_heart_rate(tables.raw_fetches(spark, root))


def normalize_sleep(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_sleep(tables.raw_fetches(spark, root))


def normalize_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_daily_stats(tables.raw_fetches(spark, root))


def normalize_stress(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_stress(tables.raw_fetches(spark, root))


def normalize_body_composition(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_body_composition(tables.raw_fetches(spark, root))


def conform_rejects(spark: SparkSession, root: str) -> DataFrame:
    return normalize.conform_rejects(tables.raw_fetches(spark, root))


# ------------------------------------------------------------------ staging

def stage_activities(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_activities_from(tables.raw_fetches(spark, root))


def stage_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_heart_rate_from(tables.raw_fetches(spark, root))


def stage_sleep(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_sleep_from(tables.raw_fetches(spark, root))


def stage_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_daily_stats_from(tables.raw_fetches(spark, root))


def stage_stress_log(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_stress_log_from(tables.raw_fetches(spark, root))


def stage_body_composition_log(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_body_composition_log_from(tables.raw_fetches(spark, root))


# ------------------------------------------------------------ daily metrics

def _staged_pair(spark, root):
    raw = tables.raw_fetches(spark, root)
    return staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw)


def join_day_activities(spark: SparkSession, root: str, dates=None) -> DataFrame:
    hr, acts = _staged_pair(spark, root)
    return metrics.join_day_activities(hr, acts, dates)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    hr, acts = _staged_pair(spark, root)
    return metrics.daily_rollup(hr, acts)


def biological_age(spark: SparkSession, root: str, base_age=metrics.BASE_AGE) -> DataFrame:
    return metrics.biological_age(daily_rollup(spark, root), base_age)


def longevity_score(spark: SparkSession, root: str, ideal_age=metrics.IDEAL_AGE) -> DataFrame:
    return metrics.longevity_score(metrics.exact_age(daily_rollup(spark, root)), ideal_age)


def daily_metrics(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    hr, acts = _staged_pair(spark, root)
    return metrics.daily_metrics(hr, acts, now)


def upsert_daily_metrics(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    return upsert.upsert_daily_metrics(tables.stored_metrics(spark, root), daily_metrics(spark, root, now))


def unscored_activity_days(spark: SparkSession, root: str) -> DataFrame:
    hr, acts = _staged_pair(spark, root)
    return quality.unscored_activity_days(acts, hr)


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    return sync_report.sync_summary(tables.raw_fetches(spark, root))


# ------------------------------------------------------------ stored metrics

def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return serving.latest_metrics(tables.stored_metrics(spark, root))


def active_days(spark: SparkSession, root: str) -> DataFrame:
    return serving.active_days(tables.stored_metrics(spark, root))


def lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    return serving.lifetime_totals(tables.stored_metrics(spark, root))


def xp_level(spark: SparkSession, root: str) -> DataFrame:
    return serving.xp_level(tables.stored_metrics(spark, root))


def aging_metrics(spark: SparkSession, root: str, age=metrics.BASE_AGE) -> DataFrame:
    return metrics.aging_metrics(tables.stored_metrics(spark, root), age)


def insight_history(spark: SparkSession, root: str, now=NOW, age=metrics.BASE_AGE) -> DataFrame:
    return metrics.insight_history(tables.stored_metrics(spark, root), now, age)


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    return serving.sync_status(tables.stored_metrics(spark, root), tables.wearers(spark, root))


def dashboard_overview(spark: SparkSession, root: str, age=metrics.BASE_AGE) -> DataFrame:
    return serving.dashboard_overview(tables.stored_metrics(spark, root), tables.wearers(spark, root), age)


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    return serving.status_labels(dashboard_overview(spark, root))


def health_insights(spark: SparkSession, root: str, age=metrics.BASE_AGE) -> DataFrame:
    return serving.health_insights(tables.stored_metrics(spark, root), tables.wearers(spark, root), age)


def insight_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return serving.insight_rule_counts(health_insights(spark, root))


def health_trends(spark: SparkSession, root: str, as_of=STORE_AS_OF, days: int = serving.TREND_DAYS) -> DataFrame:
    return serving.health_trends(tables.stored_metrics(spark, root), as_of, days)


def trend_points(spark: SparkSession, root: str, as_of=STORE_AS_OF, days: int = serving.TREND_DAYS) -> DataFrame:
    return serving.trend_points(health_trends(spark, root, as_of, days))


def health_predictions(spark: SparkSession, root: str, as_of=STORE_AS_OF, horizon: int = predictions.HORIZON_DAYS) -> DataFrame:
    return predictions.health_predictions(tables.stored_metrics(spark, root), as_of, horizon)


def approx_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_score_percentiles(tables.stored_metrics(spark, root))


def weekly_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return digests.weekly_activity_summary(tables.stored_metrics(spark, root))


def activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return digests.activity_streaks(tables.stored_metrics(spark, root))


def resting_rate_baseline(spark: SparkSession, root: str) -> DataFrame:
    return digests.resting_rate_baseline(stage_heart_rate(spark, root))


def sleep_trends(spark: SparkSession, root: str, as_of=AS_OF, days: int = serving.TREND_DAYS) -> DataFrame:
    return digests.sleep_trends(stage_sleep(spark, root), as_of, days)


def stress_daily(spark: SparkSession, root: str) -> DataFrame:
    return digests.stress_daily(stage_stress_log(spark, root))


# --------------------------------------------------------- staged activities

def recent_activities(spark: SparkSession, root: str, limit: int = serving.RECENT_LIMIT) -> DataFrame:
    return serving.recent_activities(stage_activities(spark, root), limit)


def detailed_activities(spark: SparkSession, root: str, as_of=AS_OF, days: int = serving.DETAIL_DAYS) -> DataFrame:
    return serving.detailed_activities(stage_activities(spark, root), as_of, days)


def activity_type_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.activity_type_totals(stage_activities(spark, root))


def activity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.activity_conflicts(normalize_activities(spark, root))


# ------------------------------------------------------------- data quality

def outcome_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.outcome_counts_by_day(payload_outcomes(spark, root))


def late_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_fetch_report(tables.raw_fetches(spark, root))


def failed_fetches_to_retry(spark: SparkSession, root: str) -> DataFrame:
    return quality.failed_fetches_to_retry(outcomes.payload_outcomes(tables.raw_fetches(spark, root), "error"))


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.backfill_gaps(payload_outcomes(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_daily_active_users(payload_outcomes(spark, root))


# ------------------------------------------------------------------ bundles

def daily_bundle(spark: SparkSession, root: str) -> DataFrame:
    return bundles.daily_bundle(tables.raw_fetches(spark, root))


def range_bundles(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return bundles.range_bundles(daily_bundle(spark, root), start, end)


def profile_bundle(spark: SparkSession, root: str) -> DataFrame:
    return bundles.profile_bundle(tables.account_fetches(spark, root))


def activity_summaries(spark: SparkSession, root: str, limit: int = bundles.SUMMARY_LIMIT) -> DataFrame:
    return bundles.activity_summaries(tables.raw_fetches(spark, root), limit)


def export_snapshot(spark: SparkSession, root: str, target_date=SNAPSHOT_DAY, now=NOW) -> DataFrame:
    return bundles.export_snapshot(tables.raw_fetches(spark, root), target_date, now)


# ----------------------------------------------------------------- settings

def seed_user_settings(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    return settings.seed_user_settings(tables.sync_settings(spark, root), tables.wearers(spark, root), now)


def resting_rate_median(spark: SparkSession, root: str) -> DataFrame:
    return digests.resting_rate_median(stage_heart_rate(spark, root))


def steps_calories_trend(spark: SparkSession, root: str, as_of=AS_OF, days: int = serving.TREND_DAYS) -> DataFrame:
    return digests.steps_calories_trend(stage_daily_stats(spark, root), as_of, days)


def monthly_challenge(spark: SparkSession, root: str) -> DataFrame:
    return digests.monthly_challenge(tables.stored_metrics(spark, root), tables.wearers(spark, root))


def overlapping_activities(spark: SparkSession, root: str) -> DataFrame:
    return analysis.overlapping_activities(stage_activities(spark, root))


def personal_aging(spark: SparkSession, root: str) -> DataFrame:
    return analysis.personal_aging(tables.stored_metrics(spark, root), tables.account_fetches(spark, root))


def daily_health_table(spark: SparkSession, root: str) -> DataFrame:
    logs = stage_stress_log(spark, root), stage_body_composition_log(spark, root)
    days = stage_heart_rate(spark, root), stage_sleep(spark, root), stage_daily_stats(spark, root)
    return analysis.daily_health_table(*days, *logs, stage_activities(spark, root))


def habit_correlations(spark: SparkSession, root: str) -> DataFrame:
    return analysis.habit_correlations(daily_health_table(spark, root))


def sync_plan(spark: SparkSession, root: str, now=NEXT_SYNC) -> DataFrame:
    return planning.sync_plan(seed_user_settings(spark, root, now), tables.wearers(spark, root), tables.raw_fetches(spark, root), now)


def merged_activity_time(spark: SparkSession, root: str) -> DataFrame:
    return episodes.merged_activity_time(stage_activities(spark, root))


def stress_episodes(spark: SparkSession, root: str, min_level: int = episodes.HIGH_STRESS, max_gap: int = episodes.MAX_GAP_MINUTES) -> DataFrame:
    return episodes.stress_episodes(tables.raw_fetches(spark, root), min_level, max_gap)


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.payload_schema_drift(tables.raw_fetches(spark, root))


def body_state_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return analysis.body_state_by_activity(stage_activities(spark, root), stage_body_composition_log(spark, root))


def resting_rate_shifts(spark: SparkSession, root: str, penalty: float = levels.SHIFT_PENALTY) -> DataFrame:
    return levels.resting_rate_shifts(stage_heart_rate(spark, root), penalty)


def wearer_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.wearer_retention(tables.wearers(spark, root), payload_outcomes(spark, root))


def peer_standing(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.peer_standing(latest_metrics(spark, root), personal_aging(spark, root), tables.wearers(spark, root))


def training_load(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return training.training_load(stage_activities(spark, root), as_of)
