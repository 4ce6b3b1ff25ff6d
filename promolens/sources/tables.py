"""Warehouse tables stored as one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the campaign jobs read.
CAMPAIGN_TABLES = (
    "campaign_files", "user_accounts", "membership_changes", "order_boxes",
    "web_track_events", "app_events", "gift_card_orders", "referral_invites",
    "marketing_offers", "discounts", "user_discounts", "discount_redemptions",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Lazy accessor for the tables under one root: ``wh.order_boxes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
