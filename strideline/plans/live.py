"""The dashboard's reads on a running warehouse: from its staged and metrics tables, without parsing payloads again."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.operators import serving
from strideline.plans.warehouse import BUCKET, TABLES, Warehouse, user_bucket


class LiveDashboard:
    """Dashboard reads for all ``wearers``, or for the few ``user_ids`` a page asks for.

    With ``user_ids``, staged activities are read from these users' buckets only,
    and the filter on them reaches every scan. Each read sees what the latest
    sync has written; a wearer without data gets the defaults.
    """

    def __init__(self, warehouse: Warehouse, wearers: DataFrame, user_ids: Iterable[int] | None = None):
        self.warehouse = warehouse
        self.user_ids = None if user_ids is None else sorted(set(user_ids))
        self.wearers = self._asked(wearers)

    def _asked(self, rows: DataFrame) -> DataFrame:
        return rows if self.user_ids is None else rows.where(F.col("user_id").isin(self.user_ids))

    def _read(self, name: str) -> DataFrame:
        schema, _, partition = TABLES[name]
        stored = self._asked(self.warehouse.stored(name))
        if self.user_ids and partition == BUCKET:
            stored = stored.where(reduce(or_, [F.col(BUCKET) == user_bucket(F.lit(u).cast("bigint")) for u in self.user_ids]))
        return stored.select(*schema.names)

    def overview(self) -> DataFrame:
        return serving.dashboard_overview(self._read("daily_metrics"), self.wearers)

    def insights(self) -> DataFrame:
        return serving.health_insights(self._read("daily_metrics"), self.wearers)

    def sync_status(self) -> DataFrame:
        return serving.sync_status(self._read("daily_metrics"), self.wearers)

    def trends(self, as_of, days: int = serving.TREND_DAYS) -> DataFrame:
        return serving.health_trends(self._read("daily_metrics"), as_of, days)

    def recent_activities(self, limit: int = serving.RECENT_LIMIT) -> DataFrame:
        return serving.recent_activities(self._read("staged_activities"), limit)

    def detailed_activities(self, as_of, days: int = serving.DETAIL_DAYS) -> DataFrame:
        return serving.detailed_activities(self._read("staged_activities"), as_of, days)
