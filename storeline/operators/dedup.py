"""Keep one row per key, and rows expanded back from counts.

Both work on copies collapsed to (row, count) first, so a key or a group of
identical rows holding a large share of the data is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import staged

# Largest array built when turning a count back into rows.
_CHUNK = 100_000


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, with no time zone involved."""
    day = F.unix_date(c.cast("date")).cast("bigint")
    second = F.date_part(F.lit("SECOND"), c)
    return (day * 86_400_000_000 + F.hour(c).cast("bigint") * 3_600_000_000
            + F.minute(c).cast("bigint") * 60_000_000 + (second * 1_000_000).cast("bigint"))


def rank_key(df: DataFrame, order_by: Sequence[str | tuple[str, bool]]) -> Column:
    """A struct that sorts rows of ``df`` ascending by ``order_by`` with NULLs last.

    An entry is a column name (ascending) or ``(name, ascending)``; a
    descending column must be numeric or a timestamp.
    """
    types = dict(df.dtypes)
    fields = []
    for i, spec in enumerate(order_by):
        name, ascending = (spec, True) if isinstance(spec, str) else spec
        c = F.col(name)
        if not ascending:
            c = -ntz_micros(c) if types[name].startswith("timestamp") else -c
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str | tuple[str, bool]]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, dropped): per key, the first row in ``order_by`` order.

    ``order_by`` must tell apart any two different rows of one key (listing
    every column does); identical rows are interchangeable, so one copy is
    kept and the others dropped. ``dropped`` keeps every other row, copies
    included. Key columns are matched NULL-safely.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rank = rank_key(counted, order_by)
    best = counted.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        F.min(rank).alias("_best"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    marked = counted.join(best, cond).select(*cols, "_n", (rank == F.col("_best")).alias("_win"))
    kept = marked.where("_win").select(*cols)
    rest = (marked.withColumn("_n", F.when(F.col("_win"), F.col("_n") - 1).otherwise(F.col("_n")))
            .where(F.col("_n") > 0).drop("_win"))
    return kept, expand_counts(rest, "_n")


def keep_smallest(df: DataFrame, key: str, name: str, stage: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per ``key``, the first row of ``df`` by all columns in their order, and column ``name`` of every other row, copies included.

    Whole rows are shuffled once, at most one per key and task; the others are told by counting ``name`` alone. With
    ``stage``, the kept rows are worked out once and staged.
    """
    best = df.groupBy(F.col(key).alias("_key")).agg(F.min(rank_key(df, df.columns)).alias("_best"))
    kept = best.select(*(F.col(f"_best.v{i}").alias(c) for i, c in enumerate(df.columns)))
    if stage:
        kept = staged(kept, "kept")
    counted = df.groupBy(name).agg(F.count(F.lit(1)).alias("_n")).unionByName(kept.select(name, F.lit(-1).cast("bigint").alias("_n")))
    return kept, expand_counts(counted.groupBy(name).agg(F.sum("_n").alias("_n")), "_n")


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """One row per unit of ``count_col``, without building one huge array for a large count."""
    cols = [c for c in df.columns if c != count_col]
    chunks = (df.where(F.col(count_col) > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((F.col(count_col) - 1) / _CHUNK).cast("long"))))
              .withColumn("_len", F.least(F.lit(_CHUNK).cast("long"), F.col(count_col) - F.col("_chunk") * _CHUNK)))
    return (chunks.withColumn("_one", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
            .select(*cols))
