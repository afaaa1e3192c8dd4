"""The shop's raw feeds as Spark tables.

A feed folder holds one Parquet table per feed (``customer_feed``,
``product_feed``, ``activity_feed``, plus the ``lookup_pairs`` and
``key_requests`` request tables). Column names are the CSV headers
lower-cased with other characters turned to ``_``; every feed value is the
text the shop exported, untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("customer_feed", "product_feed", "activity_feed")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a feed folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    customer: DataFrame
    product: DataFrame
    activity: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"customer_feed": self.customer, "product_feed": self.product, "activity_feed": self.activity}


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    """The three raw feeds of a feed folder."""
    return Feeds(*(read_table(spark, root, n) for n in FEED_NAMES))
