"""Serving tables kept per user: overview, recent activities and insights.

Rows are spread over the warehouse's hash buckets of ``user_id`` (the
partition column ``bucket``), so refreshing a set of users rewrites only the
buckets they fall in, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strideline import schemas
from strideline.operators import serving
from strideline.plans.parted import PartedTables
from strideline.plans.warehouse import Warehouse, user_bucket


OVERVIEW = "overview"
RECENT = "recent_activities"
INSIGHTS = "insights"


def bucket_of(user_id) -> F.Column:
    return user_bucket(F.col(user_id) if isinstance(user_id, str) else user_id)


class ServingTables(PartedTables):
    """The three serving tables under ``root``."""

    def _read_bucketed(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A serving table; typed and empty when it has no rows yet."""
        empty = lambda schema: self.spark.createDataFrame([], schema)
        rows = self._rows(empty(schemas.DAILY_METRICS), empty(schemas.STAGED_ACTIVITIES), empty(schemas.WEARERS))[name]
        return self._read_bucketed(name, rows.schema).drop("bucket")

    @staticmethod
    def _rows(metrics: DataFrame, activities: DataFrame, wearers: DataFrame) -> dict[str, DataFrame]:
        return {
            OVERVIEW: serving.dashboard_overview(metrics, wearers),
            RECENT: serving.recent_activities(activities),
            INSIGHTS: serving.health_insights(metrics, wearers),
        }

    def compute(self, users: DataFrame, wearers: DataFrame, warehouse: Warehouse, buckets: list | None = None) -> dict[str, DataFrame]:
        """The serving rows of ``users`` (whose buckets are ``buckets``) from the current warehouse.

        Anyone with staged activities has recent activities; the overview and
        the insights are for ``wearers`` only.
        """
        metrics = warehouse.read_for_users("daily_metrics", users)
        acts = warehouse.read_for_users("staged_activities", users, buckets)
        return self._rows(metrics, acts, wearers.join(users, "user_id", "left_semi"))

    def init_if_missing(self, wearers: DataFrame, warehouse: Warehouse) -> None:
        """Compute every wearer's rows once, in each table that does not exist yet or was not written whole."""
        for name, rows in self._rows(warehouse.read("daily_metrics"), warehouse.read("staged_activities"), wearers).items():
            if self.exists(f"{self.path(name)}/_SUCCESS"):
                continue
            rows.withColumn("bucket", bucket_of("user_id")).write.mode("overwrite").partitionBy("bucket").parquet(self.path(name))

    def refresh(self, users: DataFrame, wearers: DataFrame, warehouse: Warehouse) -> None:
        """Replace the rows of ``users`` in every serving table, rewriting only their buckets."""
        users = users.select("user_id").distinct()
        buckets = [r[0] for r in users.select(bucket_of("user_id").alias("b")).distinct().collect()]
        if not buckets:
            return
        self.finish_interrupted_swaps()
        fresh = self.compute(users, wearers, warehouse, buckets)
        for name, rows in fresh.items():
            current = self._read_bucketed(name, rows.schema).where(F.col("bucket").isin(buckets)).drop("bucket")
            kept = current.join(users, "user_id", "left_anti")
            merged = kept.unionByName(rows).withColumn("bucket", bucket_of("user_id"))
            self.replace_parts(name, merged, "bucket")
