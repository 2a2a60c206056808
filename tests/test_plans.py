"""Plan checks: no Python UDFs, no single-partition exchanges, filters reach the scan, missing tables read as empty."""

import datetime as dt
import re

import pytest

from strideline import schemas
from strideline.operators import normalize as N
from strideline.plans import reports, tables
from strideline.plans.parsed import ParsedBatch
from strideline.sources.landing import read_payloads
from strideline.sources.stored import read_stored_metrics

QUERIES = [
    "daily_metrics", "payload_outcomes", "conform_rejects", "stage_activities", "recent_activities",
    "dashboard_overview", "health_insights", "health_trends", "daily_bundle", "sync_summary",
    "backfill_gaps", "activity_summaries", "export_snapshot", "approx_daily_active_users",
]


def _plan(df) -> str:
    utils = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["payload_outcomes", "outcome_counts_by_day", "failed_fetches_to_retry"])
def test_outcomes_read_the_landing_table_once(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    assert len([line for line in plan.splitlines() if line.startswith("ReadSchema")]) == 1


def test_a_sync_reads_each_landed_payload_once(spark, data_dir):
    raw = tables.raw_fetches(spark, f"{data_dir}/sf0.001")
    parsed = ParsedBatch(raw)
    try:
        steps = [*parsed.objects.values(), parsed.activity_lists, parsed.activity_elements, parsed.opaque, parsed.failed]
        for step in steps:
            assert "raw_fetches.parquet" not in _plan(step)
        sleep = [line for line in _plan(parsed.objects["sleep"]).splitlines() if line.strip().startswith("PartitionFilters")]
        assert sleep and all("= sleep" in line for line in sleep)
        assert parsed.batch.count() == raw.count()
    finally:
        parsed.release()


def test_kind_and_date_filters_reach_the_scan(spark, data_dir):
    df = read_payloads(spark, f"{data_dir}/sf0.001/raw_fetches.parquet", ["sleep"], dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    pushed = [line for line in _plan(df).splitlines() if line.startswith("PushedFilters")]
    assert pushed and "sleep" in pushed[0]
    assert "GreaterThanOrEqual(date,2024-03-01)" in pushed[0] and "LessThanOrEqual(date,2024-03-31)" in pushed[0]


def test_projection_reaches_the_scan(spark, data_dir):
    plan = _plan(reports.dashboard_overview(spark, f"{data_dir}/sf0.001"))
    schemas_read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "biological_age" in line]
    assert schemas_read
    for unused in ("total_steps", "resting_heart_rate", "processed_at", "max_heart_rate"):
        assert unused not in schemas_read[0]


def test_missing_table_reads_empty_and_typed(spark, tmp_path):
    df = read_stored_metrics(spark, str(tmp_path / "absent"))
    assert df.count() == 0 and df.schema == schemas.DAILY_METRICS


@pytest.mark.parametrize("spec", N.OBJECT_KINDS, ids=lambda spec: spec.kind)
def test_typing_a_payload_stays_small_enough_for_the_jvm_to_compile(spark, tmp_path, capsys, spec):
    spark.createDataFrame([], schemas.RAW_FETCHES).write.parquet(f"{tmp_path}/raw")
    raw = spark.read.schema(schemas.RAW_FETCHES).parquet(f"{tmp_path}/raw")
    N.typed_payloads(raw, spec, dedup=False).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
