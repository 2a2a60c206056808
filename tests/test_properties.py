"""Properties over a whole data set: users are independent, scores stay in range, every wearer gets an insight."""

from pyspark.sql import functions as F

from strideline.operators import metrics, serving, staging
from strideline.plans import reports, tables


def test_one_users_rows_never_affect_another(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = tables.raw_fetches(spark, root)
    users = [r.user_id for r in raw.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    full = metrics.daily_metrics(staging.staged_heart_rate_from(raw), staging.staged_activities_from(raw), reports.NOW)
    for user in users:
        alone = raw.where(F.col("user_id") == user)
        own = metrics.daily_metrics(staging.staged_heart_rate_from(alone), staging.staged_activities_from(alone), reports.NOW)
        assert sorted(map(tuple, own.collect())) == sorted(map(tuple, full.where(F.col("user_id") == user).collect()))


def test_scores_in_range_and_every_wearer_has_an_insight(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = reports.daily_metrics(spark, root).agg(F.min("longevity_score"), F.max("longevity_score")).first()
    assert 70 <= scores[0] <= scores[1] <= 100
    wearers = {r.user_id for r in tables.wearers(spark, root).collect()}
    with_insight = {r.user_id for r in serving.health_insights(tables.stored_metrics(spark, root), tables.wearers(spark, root)).collect()}
    assert wearers == with_insight
