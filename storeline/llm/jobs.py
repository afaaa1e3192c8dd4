"""One function per job over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.exact_duplicates import exact_duplicates
from storeline.llm.license_scan import scan_licenses
from storeline.llm.line_templates import drop_recurring_lines
from storeline.llm.mixing import mix_sources
from storeline.llm.near_duplicates import near_duplicates
from storeline.llm.packing import pack_documents
from storeline.llm.personal_data import personal_data_report
from storeline.llm.quality_model import score_quality
from storeline.llm.repetition import repetition_report
from storeline.llm.toxicity import score_toxicity
from storeline.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their shingles, and which one of each is kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mix = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("row.doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                      F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies") + F.col("mix_part")).alias("taken"))


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(_table(spark, folder, "documents"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats itself, and whether it passes the quality rules."""
    return repetition_report(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), train=~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity of each document."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each is kept."""
    return exact_duplicates(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose notices stand in documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the records of all pages say once written to WARC archives and read back."""
    records = read_archives(write_archives(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, payment cards, phone numbers and access keys in all documents."""
    return personal_data_report(_table(spark, folder, "documents"))
