"""How each fetch went, the way a sync logs it.

``privacy_protected`` (daily stats hidden by the user's privacy settings),
``error`` (failed fetch, invalid JSON, or a payload or activity element the
typed staging rejects), ``empty`` (JSON ``null``, ``{}`` or ``[]``), else ``ok``.

The landing table is read once and each payload parsed once; the checks are
chosen by the fetch's kind. They give a verdict only, not the typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.functions.coerce import any_problem_sql
from strideline.functions.fence import fence
from strideline.operators import normalize as N
from strideline.sources.landing import distinct_fetches

PRIVACY_MARKER = "privacyProtected"
OUTCOMES = ["ok", "empty", "privacy_protected", "error"]
OUTCOME_COLUMNS = ["fetch_id", "user_id", "date", "kind", "fetched_at", "outcome"]


def classify(kind: Column, error: Column, rejected: Column, empty: Column) -> Column:
    """The outcome of one fetch from its kind, error text, and whether its payload was rejected or empty."""
    return (
        F.when((kind == "daily_stats") & F.coalesce(error.contains(PRIVACY_MARKER), F.lit(False)), F.lit("privacy_protected"))
        .when(error.isNotNull() | F.coalesce(rejected, F.lit(False)), F.lit("error"))
        .when(F.coalesce(empty, F.lit(False)), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def outcomes_of(fetches: DataFrame, *carry: str) -> DataFrame:
    """Outcome of every landed fetch row (a copy of a fetch gets its own, identical row), with the columns ``carry``."""
    payload = F.when(F.col("error").isNull(), N.parse_json(F.col("payload")))
    carried = [c for c in carry if c != "error"]
    rows = fence(fetches.select(*OUTCOME_COLUMNS[:-1], "error", *carried, payload.alias("v")), ["v"])

    def by_kind(of_object, activities: str, other: str) -> str:
        objects = " ".join(f"WHEN '{spec.kind}' THEN {of_object(spec)}" for spec in N.OBJECT_KINDS)
        return f"CASE kind {objects} WHEN 'activities' THEN {activities} ELSE {other} END"

    elements = "try_variant_get(v, '$', 'array<variant>')"
    rows = rows.selectExpr("*", f"{by_kind(lambda spec: spec.counted_sql, 'v', 'v')} AS counted")
    rows = rows.selectExpr("*", f"coalesce({by_kind(lambda spec: spec.empty_sql, f'size({elements}) = 0', N.is_empty_json_sql('v'))}, false) AS empty")
    wrong = by_kind(
        lambda spec: f"({' OR '.join([*spec.misshapen_sql, any_problem_sql('counted', spec.fields)])})",
        f"coalesce(exists({elements}, el -> {N.rejected_element_sql('el')}), true)",
        "false",
    )
    rows = rows.selectExpr("*", f"v IS NULL OR (NOT empty AND {wrong}) AS rejected")
    outcome = classify(F.col("kind"), F.col("error"), F.col("rejected"), F.col("empty"))
    return rows.select(*OUTCOME_COLUMNS[:-1], outcome.alias("outcome"), *carry)


def payload_outcomes(raw: DataFrame, *carry: str) -> DataFrame:
    """One row per distinct fetch with its outcome and the landed columns ``carry`` (``error`` can be).

    Copies of a fetch are identical and so get identical outcomes; they are
    dropped at the end, on the narrow outcome rows, rather than by shuffling
    whole payloads up front.
    """
    return distinct_fetches(outcomes_of(raw, *carry))


def rejected_fetches(raw: DataFrame) -> DataFrame:
    """The landed rows that were fetched without an error and yet hold something typed staging rejects.

    One pass over the landing table; the quarantine needs only these few rows.
    """
    return outcomes_of(raw, "payload", "error").where("outcome = 'error' and error is null").select(raw.columns)
