"""Mixing sources to target weights, by thresholds on a hash of each document.

Every source takes the documents whose hash lies below its threshold, so the choice needs no
sort and is the same in every run and layout. The threshold comes from a histogram of words by
source and hash range; only the range in which the budget ends is divided further, down to the one document that no
longer fits. Of that document the mix takes the words that are left. Sources, targets and thresholds are Spark
tables with a row for each source, so there may be any number of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators.ids import assign_ids
from storeline.session import broadcast_if_small, staged

#: Weights of the sources in the order of their names.
WEIGHTS = (1, 2, 3)
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
HASH_BITS, STEP_BITS = 60, 12


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, words) with ``target``: shares of all words by weight, none above three times the source's own.

    Weights go to the sources by name, NULL last, over and over. What a source can't give is shared out by weight among the others.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    most = F.col("words") * MOST_REPEATS
    table = staged(assign_ids(sources, ["source"], "number", 0).select("source", "words", weight.alias("weight")), "sources")
    share, full = 0.0, -1
    while True:  # a source that is full once stays so, as the others' share only grows
        is_full = F.col("weight") * share >= most
        now = table.agg(F.count_if(is_full).alias("full"), F.sum("words").alias("all"), F.sum(F.when(is_full, most)).alias("given"),
                        F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            return table.select("source", "words", F.least(F.col("weight") * share, most).cast("double").alias("target"))
        full, share = now["full"], (now["all"] - (now["given"] or 0)) / now["weight"]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` under ``row``, with ``mix_size`` (words), ``mix_source_size``, ``mix_target``, ``mix_copies`` (whole ones, 0 to 3)
    and ``mix_part`` (words taken besides) of each row.

    Rows with a NULL source form a source of their own, the last one. NULL texts have no words.
    Equal rows share a hash and so are taken together.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - HASH_BITS)
    sizes = staged(docs.select(F.col("source").cast("string").alias("source"), size.alias("size"), key.alias("key")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("words")), weights)
    whole = F.when(F.col("words") > 0, F.least(F.floor(F.col("target") / F.col("words")), F.lit(MOST_REPEATS))).otherwise(1).cast("int")
    plan = staged(targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("words")), "plan")
    ends = _thresholds(sizes, plan.select("source", "rest"))
    plan = plan.join(ends, plan["source"].eqNullSafe(ends["name"]), "left").select(
        F.col("source").alias("mix_source"), F.col("words").alias("mix_source_size"), F.col("target").alias("mix_target"), "whole", "end", "part")
    rows = docs.select(F.struct("*").alias("row"), size.alias("mix_size"), key.alias("mix_key"))
    joined = rows.join(broadcast_if_small(staged(plan, "plan")), F.col("row.source").cast("string").eqNullSafe(F.col("mix_source")))
    copies = F.col("whole") + F.coalesce(F.col("mix_key") < F.col("end"), F.lit(False)).cast("int")
    part = F.when(F.col("mix_key") == F.col("end"), F.least("part", "mix_size")).otherwise(0)
    return joined.select("row", "mix_size", "mix_source_size", "mix_target", copies.alias("mix_copies"), part.cast("bigint").alias("mix_part"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as the mix takes it, with its columns as they were.

    One document of each source may come with its first words only, so that the source meets its target.
    """
    copies = F.sequence(F.lit(1), F.col("mix_copies") + (F.col("mix_part") > 0).cast("int"))
    taken = mix_sources(docs, weights).where("mix_copies + mix_part > 0").select("row", "mix_copies", "mix_part", F.explode(copies).alias("copy"))
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("copy") > F.col("mix_copies"), F.rtrim(F.array_join(F.slice(words, 1, F.col("mix_part").cast("int")), ""))).otherwise(F.col("row.text"))
    return taken.select(*(text.alias(x) if x == "text" else F.col(f"row.`{x}`") for x in docs.columns))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source (``name``), the hash at which its budget ends, and the words that are left for each document with that hash."""
    open_ = staged(budgets.select(F.col("source").alias("name"), F.lit(0).cast("bigint").alias("start"), F.col("rest").alias("budget")), "budgets")
    by_cell = Window.partitionBy("name").orderBy("cell")  # at most 2 ** STEP_BITS cells a source
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = sizes.where("size > 0").join(broadcast_if_small(open_), F.col("source").eqNullSafe(F.col("name"))
                                              & (F.shiftright("key", shift + STEP_BITS) == F.shiftright("start", shift + STEP_BITS)))
        cells = (inside.groupBy("name", "budget", F.shiftright("key", shift).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).withColumn("before", F.sum("size").over(by_cell) - F.col("size")))
        last = cells.where("before <= budget").groupBy("name", "budget").agg(F.max_by(F.struct("cell", "before", "rows"), "cell").alias("x"))
        open_ = staged(last.select("name", F.shiftleft("x.cell", shift).alias("start"), (F.col("budget") - F.col("x.before")).alias("budget"), "x.rows"), "budgets")
    return open_.select("name", F.col("start").alias("end"), F.floor(F.col("budget") / F.col("rows")).alias("part"))
