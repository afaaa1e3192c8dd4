"""Column profiles of the feeds and of the variant table.

A profile can also grow with each delivery: counts and lengths add up, and distinct values are kept as sketches that merge, so
earlier deliveries are never read again. Merged distinct counts are estimates, mostly within 3% of the truth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.clean import strip_space
from storeline.plans.warehouse import retried
from storeline.sources.storage import TableStore

PROFILES = "delivery_profiles"
#: Sketches have 2 to this power registers, at most 4 KB each.
SKETCH_BITS = 12


def feed_quality_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, column): rows, NULLs, blank texts, distinct values, shortest and longest text.

    All columns of a feed are unpivoted into (column, value) pairs and
    collapsed to distinct values with their counts first, so each column's
    distinct count is one more aggregation, not one distinct aggregate per
    column over the whole feed.
    """
    parts = []
    for feed, df in feeds.items():
        text_cols = {name for name, t in df.dtypes if t == "string"}
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"),
                                   F.lit(c in text_cols).alias("t")) for c in df.columns])
        values = (df.select(F.explode(pairs).alias("p")).select("p.c", "p.v", "p.t")
                  .groupBy("c", "v", "t").agg(F.count(F.lit(1)).alias("n")))
        blank = F.col("t") & F.col("v").isNotNull() & (strip_space("v") == "")
        length = F.when(F.col("t"), F.length("v"))
        prof = values.groupBy("c").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
            F.count("v").alias("distinct_values"),
            F.min(length).cast("int").alias("min_length"), F.max(length).cast("int").alias("max_length"))
        parts.append(prof.select(F.lit(feed).alias("feed"), F.col("c").alias("column_name"), "rows", "nulls",
                                 "blanks", "distinct_values", "min_length", "max_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def variant_profile(variants: DataFrame) -> DataFrame:
    """Count, minimum and maximum of size, color and stock_quantity, all as text."""
    agg = variants.agg(
        *[F.count(c).alias(f"count_{c}") for c in ("size", "color", "stock_quantity")],
        *[F.min(c).alias(f"min_{c}") for c in ("size", "color", "stock_quantity")],
        *[F.max(c).alias(f"max_{c}") for c in ("size", "color", "stock_quantity")])
    rows = []
    for stat in ("count", "min", "max"):
        rows.append(agg.select(F.lit(stat).alias("summary"),
                               *[F.col(f"{stat}_{c}").cast("string").alias(c)
                                 for c in ("size", "color", "stock_quantity")]))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def column_sketches(feeds: dict[str, DataFrame], month: str | None = None) -> DataFrame:
    """Mergeable profile of each feed column, and with ``month`` one for each month of that time column (``month``, NULL for no time)."""
    parts = []
    for feed, df in feeds.items():
        text = {name for name, kind in df.dtypes if kind == "string"}
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"), F.lit(c in text).alias("t"))
                          for c in df.columns])
        by = [F.trunc(month, "month").alias("month")] if month else []
        length = F.when(F.col("t"), F.length("v"))
        parts.append(df.select(*by, F.explode(pairs).alias("p")).select(*["month"] * len(by), "p.*")
                     .groupBy(F.lit(feed).alias("feed"), "column_name", *["month"] * len(by)).agg(
            F.count("*").alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
            F.count_if(F.col("t") & (strip_space("v") == "")).alias("blanks"),
            F.hll_sketch_agg(F.when(F.col("v").isNotNull(), F.xxhash64("v")), SKETCH_BITS).alias("sketch"),
            F.min(length).alias("min_length"), F.max(length).alias("max_length")))
    return reduce(DataFrame.unionByName, parts)


def merged_profile(sketches: DataFrame) -> DataFrame:
    """The columns of ``feed_quality_profile`` from the sketches of any number of deliveries."""
    return sketches.groupBy("feed", "column_name").agg(
        *[F.sum(x).alias(x) for x in ("rows", "nulls", "blanks")],
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"))


def profile_delivery(store: TableStore, name: str, feeds: dict[str, DataFrame]) -> DataFrame:
    """Add the delivery known by ``name`` to the stored profile; the profile of all deliveries so far.

    Only the delivery's own rows are read. A name that was added before changes nothing.
    """
    def add() -> None:
        manifest = store.manifest()
        entry = manifest["tables"].get(PROFILES)
        names = entry["names"] if entry else []
        if name in names:
            return
        rows = column_sketches(feeds)
        new = store.extended(PROFILES, rows, entry) if entry else TableStore.entry_of([store.stage(PROFILES, rows)], rows.schema.json())
        store.publish({PROFILES: {**new, "names": [*names, name]}}, after=manifest["sequence"])

    retried(add)
    return merged_profile(store.read(PROFILES))


def monthly_feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each feed column in each month of delivery, with the distinct values of the month and of all months up to it.

    A column that suddenly has more NULLs or blanks, or many values never seen before, shows a delivery that went wrong.
    """
    so_far = Window.partitionBy("feed", "column_name").orderBy("month")  # a row per month, whatever the feeds' size
    return column_sketches(feeds, "delivered_at").select(
        "feed", "column_name", "month", "rows", "nulls", "blanks", F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_so_far"), "min_length", "max_length")
