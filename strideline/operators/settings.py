"""Sync settings: exactly one record per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions.time import ntz

#: Settings given to a user without any stored record.
DEFAULT_SYNC_ENABLED = True
DEFAULT_SYNC_FREQUENCY = "daily"

SETTINGS_COLUMNS = ["user_id", "sync_enabled", "sync_frequency", "created_at", "updated_at"]


def seed_user_settings(settings: DataFrame, wearers: DataFrame, now) -> DataFrame:
    """One settings row per known user.

    A user with records keeps the latest (greatest ``updated_at``, then
    ``setting_id``) exactly as stored; a wearer without records gets the
    defaults stamped ``now``. Records without a user id are dropped; users with
    records who are not wearers are kept.
    """
    stored = settings.where(F.col("user_id").isNotNull())
    latest = stored.groupBy("user_id").agg(
        F.max_by(F.struct("sync_enabled", "sync_frequency", "created_at", "updated_at"), F.struct("updated_at", "setting_id")).alias("s")
    )
    kept = latest.select("user_id", "s.*")
    missing = wearers.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(kept.select("user_id"), "user_id", "left_anti")
    stamp = ntz(now)
    seeded = missing.select(
        "user_id",
        F.lit(DEFAULT_SYNC_ENABLED).alias("sync_enabled"),
        F.lit(DEFAULT_SYNC_FREQUENCY).alias("sync_frequency"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    return kept.select(*SETTINGS_COLUMNS).unionByName(seeded)
