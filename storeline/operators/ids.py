"""Dense, repeatable 64-bit ids without a single-task global sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone changes with the input's layout.
Here the rows are range-partitioned on the ordering (plus a random salt
that only spreads identical rows, which may take their ids in any order),
sorted within each range and staged in the shared folder together with its
range and its position there, from ``monotonically_increasing_id()``. A
running sum over the per-range row counts (one row per range, so a bounded
broadcast) gives each range its first id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators.dedup import ntz_micros
from storeline.session import staged

_POSITION_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def order_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    """Ascending sort expressions with NULLs last, from names or ready Columns."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "row_id",
               start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number ``df`` densely from ``start`` in the order ``order_by`` (ascending, NULLs last).

    Rows equal in every ordering column take consecutive ids in any order. The
    ids do not depend on how the input is split or ordered. ``start`` may be a
    Column holding a one-row scalar expression (for example a stored maximum
    plus one). The id column comes first in the result.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exprs = order_exprs(order_by) + [F.col("_salt")]
    ranged = staged(df.withColumn("_salt", F.rand(17))
                    .repartitionByRange(n, *exprs)
                    .sortWithinPartitions(*exprs)
                    .drop("_salt")
                    .withColumn("_place", F.monotonically_increasing_id()), "ranged")
    placed = (ranged.withColumn("_part", F.shiftright("_place", _POSITION_BITS))
              .withColumn("_pos", F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = (placed.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                .withColumn(id_col, (first.cast("bigint") + F.col("_offset") + F.col("_pos")).cast("bigint")))
    return numbered.select(id_col, *df.columns)


def number_in_time(df: DataFrame, order_by: Sequence[str], id_col: str, start: int | Column = 1, slots: int | None = None) -> DataFrame:
    """Number ``df`` as ``assign_ids`` does, where ``order_by`` begins with a time in whole seconds and an integer of 32 bits.

    The rows are cut into slots of about equal size by those two columns alone. Their sizes are counted first, so
    every slot's first id is known before any row moves, and the rows are shuffled once and never staged. ``df`` is read three times.
    """
    cut = _in_slots(df, df, order_by[:2], slots)
    row = F.row_number().over(Window.partitionBy("_slot").orderBy(*order_exprs(order_by)))
    before = _rows_before(cut, [F.lit(1)])[0]
    first = start if isinstance(start, Column) else F.lit(start)
    return cut.withColumn(id_col, first.cast("bigint") + before + row - 1).select(id_col, *df.columns)


def number_parts_in_time(df: DataFrame, times: DataFrame, parts: dict[str, tuple[Column, Sequence[str | Column], int]],
                         by: tuple[str, str], slots: int | None = None) -> DataFrame:
    """Number several parts of ``df``, which may overlap, each as ``number_in_time`` does; the rows are shuffled once for all and staged.

    ``parts`` gives for each id column which rows it numbers (it is NULL in the others), their order and the first id. Every
    order begins with the columns ``by``, a time in whole seconds and an integer of 32 bits. ``times`` has these columns
    too, for about the same rows; the slots are chosen by it, so that ``df`` is worked out only once.
    """
    cut = _in_slots(df, times, by, slots).repartition("_slot")
    for name, (chosen, order, _) in parts.items():
        row = F.row_number().over(Window.partitionBy("_slot", "_chosen").orderBy(*order_exprs(order)))
        cut = cut.withColumn("_chosen", chosen).withColumn(name, F.when(F.col("_chosen"), row)).drop("_chosen")
    cut = staged(cut, "numbered")
    before = _rows_before(cut, [F.col(x) for x in parts])
    ids = {name: F.col(name) + offset + F.lit(start - 1).cast("bigint") for (name, (_, _, start)), offset in zip(parts.items(), before)}
    return cut.withColumns(ids).drop("_slot")


def _in_slots(df: DataFrame, times: DataFrame, by: Sequence[str], slots: int | None) -> DataFrame:
    """``df`` with the slot of each row by a time and an integer, slots being of about equal size in ``times``."""
    from pyspark.ml.feature import Bucketizer

    time, whole = by
    n = slots or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    second = F.floor(ntz_micros(F.col(time)) / F.lit(1_000_000))
    # 32 bits of time and the upper 21 of the integer, NULL like the largest: a double holds 53 exactly
    place = (second * (1 << 21) + F.coalesce(F.shiftright(F.col(whole).cast("bigint") + (1 << 31), 11), F.lit((1 << 21) - 1))).cast("double")
    cuts = times.select(place.alias("_place")).agg(F.percentile_approx("_place", [i / n for i in range(1, n + 1)], 2 * n)).first()[0]
    cuts = sorted(set(cuts or [0.0]))  # no rows, no percentiles
    cutter = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_place", outputCol="_slot")
    return cutter.transform(df.withColumn("_place", place)).withColumn("_slot", F.col("_slot").cast("int")).drop("_place")


def _rows_before(cut: DataFrame, counted: list[Column]) -> list[Column]:
    """For each column in ``counted``, how many values it has in the slots before a row's own."""
    sizes = {slot: counts for slot, *counts in cut.groupBy("_slot").agg(*(F.count(x).alias(f"n{i}") for i, x in enumerate(counted))).collect()}
    offsets = [[0] * len(counted)]
    for slot in range(max(sizes, default=0)):
        offsets.append([x + y for x, y in zip(offsets[-1], sizes.get(slot, [0] * len(counted)))])
    return [F.element_at(F.lit(list(x)).cast("array<bigint>"), F.col("_slot") + 1) for x in zip(*offsets)]
