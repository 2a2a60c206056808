"""Per-user forecasts of daily health measures.

Each user gets a least-squares linear trend per measure, fitted on their
stored days. The fit needs only five sums per user and measure (count, sum
of x, of y, of x*y and of x*x), so training is one grouped aggregation with
map-side partial sums, whatever the history's length or a user's share of
it. Users with fewer than two distinct days, or a flat calendar, are
predicted by their mean. Scores are clamped to their 70-100 range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.operators.metrics import SCORE_CEILING, SCORE_FLOOR

#: Measures forecast, with the rows that count as observations.
MEASURES = {
    "biological_age": lambda c: c.isNotNull() & (c != 0),
    "longevity_score": lambda c: c.isNotNull(),
    "resting_heart_rate": lambda c: c.isNotNull() & (c != 0),
}
HORIZON_DAYS = 7
_EPOCH = dt.date(2000, 1, 1)


def _x(date_col: Column) -> Column:
    return F.datediff(date_col, F.lit(_EPOCH)).cast("double")


def fit_trends(metrics: DataFrame, before=None) -> DataFrame:
    """Per user and measure: intercept, slope and the number of training days (days before ``before`` if given)."""
    rows = metrics if before is None else metrics.where(F.col("date") < F.lit(before))
    x = _x(F.col("date"))
    aggs = [F.count(F.lit(1)).alias("days")]
    for name, observed in MEASURES.items():
        y = F.col(name).cast("double")
        keep = observed(F.col(name))
        xs = F.when(keep, x)
        ys = F.when(keep, y)
        aggs += [
            F.count(ys).alias(f"{name}_n"),
            F.sum(xs).alias(f"{name}_sx"),
            F.sum(ys).alias(f"{name}_sy"),
            F.sum(xs * ys).alias(f"{name}_sxy"),
            F.sum(xs * xs).alias(f"{name}_sxx"),
        ]
    sums = rows.groupBy("user_id").agg(*aggs)
    out = [F.col("user_id"), F.col("days").cast("bigint").alias("trained_days")]
    for name in MEASURES:
        n, sx, sy, sxy, sxx = (F.col(f"{name}_{k}") for k in ("n", "sx", "sy", "sxy", "sxx"))
        denom = n * sxx - sx * sx
        slope = F.when((n >= 2) & (F.abs(denom) > F.lit(1e-9)), (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
        mean_y = sy / n
        mean_x = sx / n
        out += [
            F.when(n > 0, mean_y - slope * mean_x).alias(f"{name}_intercept"),
            F.when(n > 0, slope).alias(f"{name}_slope"),
        ]
    return sums.select(*out)


def predict(trends: DataFrame, dates: DataFrame) -> DataFrame:
    """Forecasts for each ``(user_id, date)`` of ``dates`` from the fitted trends."""
    joined = dates.join(trends, "user_id")
    x = _x(F.col("date"))
    cols = [F.col("user_id"), F.col("date")]
    for name in MEASURES:
        value = F.col(f"{name}_intercept") + F.col(f"{name}_slope") * x
        if name == "longevity_score":
            value = F.least(F.lit(float(SCORE_CEILING)), F.greatest(F.lit(float(SCORE_FLOOR)), value))
        cols.append(F.when(F.col(f"{name}_intercept").isNotNull(), value).alias(name))
    cols.append(F.col("trained_days"))
    return joined.select(*cols)


def health_predictions(metrics: DataFrame, as_of, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts of age, score and resting rate for the ``horizon`` days from ``as_of``, trained on earlier days."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    trends = fit_trends(metrics, before=as_of)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(int(horizon), 1) - 1)))
    dates = trends.select("user_id", ahead.alias("h")).select(
        "user_id", F.date_add(F.lit(as_of), F.col("h")).alias("date"), (F.col("h") + 1).cast("int").alias("horizon")
    )
    if horizon <= 0:
        dates = dates.limit(0)
    preds = predict(trends, dates.select("user_id", "date"))
    return preds.join(dates, ["user_id", "date"]).select("user_id", "date", "horizon", *MEASURES.keys(), "trained_days")
