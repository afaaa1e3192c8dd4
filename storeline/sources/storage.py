"""A folder of published Parquet tables with atomic switching.

Every table version is written to a folder of its own and never changed
afterwards. A table is a list of such segments (an append adds one). The
*manifest*, a small JSON file, names the segments of every table; each
publication writes a new manifest under the next sequence number (written
to a temporary name, then renamed), and readers take the highest complete
one. So readers see a table's previous complete version or its new one,
never a half-written folder, and a job never overwrites a path it reads.

Transactions are stored partitioned by period (the four 2023 quarters and
a catch-all); a time-range read selects only the periods that can hold the
range, so Spark prunes the other partition folders.

Rows are withdrawn without rewriting the files that hold them: the manifest
lists the spans of delivery times that readers leave out of a segment.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import model
from storeline.session import COMPRESSION, hadoop_fs, read_text

MANIFEST_DIR = "_manifest"


class StoreChanged(RuntimeError):
    """Another job published tables since the ones that a job worked from were read."""


@dataclass
class Segment:
    path: str
    partition_by: str | None = None


class TableStore:
    """Published tables below ``root`` (a folder on a file system every executor reaches)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------------- manifest

    def _manifest_paths(self) -> list[str]:
        fs, hpath = hadoop_fs(self.spark, f"{self.root}/{MANIFEST_DIR}")
        if not fs.exists(hpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("_"))

    def manifest(self) -> dict:
        names = self._manifest_paths()
        if not names:
            return {"sequence": 0, "tables": {}}
        text = read_text(self.spark, f"{self.root}/{MANIFEST_DIR}/{names[-1]}")
        return json.loads(text)

    def sequence(self) -> int:
        """The number of the latest publication."""
        return self.manifest()["sequence"]

    def publish(self, entries: dict[str, dict], drop: tuple[str, ...] = (), after: int | None = None) -> None:
        """Switch readers to new table entries at once (one manifest write for all of them).

        ``after`` is the publication that the new entries were made from. If there has been another one since, nothing is
        switched and ``StoreChanged`` is raised.
        """
        current = self.manifest()
        if after is not None and current["sequence"] != after:
            raise StoreChanged(f"publication {current['sequence']} came after {after}")
        tables = {k: v for k, v in current["tables"].items() if k not in drop}
        tables.update(entries)
        seq = current["sequence"] + 1
        doc = json.dumps({"sequence": seq, "tables": tables}, sort_keys=True)
        fs, tmp = hadoop_fs(self.spark, f"{self.root}/{MANIFEST_DIR}/_tmp-{uuid.uuid4().hex}")
        tmp = fs.makeQualified(tmp)
        out = fs.create(tmp, False)
        out.write(bytearray(doc.encode("utf-8")))
        out.close()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        final = hadoop.Path(tmp.getParent(), f"{seq:012d}.json")
        # This rename fails where the target exists, so another writer's publication is never replaced.
        try:
            hadoop.FileContext.getFileContext(tmp.toUri(), sc._jsc.hadoopConfiguration()).rename(
                tmp, final, sc._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise StoreChanged(f"publication {seq} exists already") from error
            raise

    # ---------------------------------------------------------------- tables

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def entry(self, name: str) -> dict:
        return self.manifest()["tables"][name]

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None,
              sort_within: tuple[str, ...] = ()) -> Segment:
        """Write ``df`` as a new, unpublished segment of table ``name``.

        A partitioned table is not shuffled by its partition column (one
        period can hold a fifth of all rows); every task sorts its rows by the
        partition column first, so it writes one period's file at a time.
        """
        path = f"{self.root}/{name}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        out = df
        order = ((partition_by,) if partition_by else ()) + tuple(sort_within)
        if order:
            out = out.sortWithinPartitions(*order)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path, compression=COMPRESSION)
        return Segment(path, partition_by)

    @staticmethod
    def entry_of(segments: list[Segment], schema: str, **extra) -> dict:
        return {"segments": [{"path": s.path, "partition_by": s.partition_by} for s in segments],
                "schema": schema, **extra}

    def reset(self, name: str, schema) -> None:
        """Replace table ``name`` with an empty table of ``schema``, ready for appends."""
        empty = self.spark.createDataFrame([], schema)
        seg = self.stage(name, empty)
        self.publish({name: TableStore.entry_of([seg], schema.json())})

    def extended(self, name: str, rows: DataFrame, entry: dict | None = None, **stage_options) -> dict:
        """The entry of table ``name``, or ``entry``, with ``rows`` written as one more segment, not yet published."""
        entry, seg = entry or self.entry(name), self.stage(name, rows, **stage_options)
        return {**entry, "segments": [*entry["segments"], {"path": seg.path, "partition_by": seg.partition_by}]}

    def read(self, name: str, periods: list[str] | None = None, withdrawn: bool = False) -> DataFrame:
        """The current version of table ``name``; ``periods`` limits a partitioned table's folders.

        With ``withdrawn``, rows that were withdrawn but are still in the files come too.
        """
        entry = self.entry(name)
        out = None
        for seg in entry["segments"]:
            reader = self.spark.read.schema(_stored_schema(entry))
            if seg["partition_by"]:
                df = reader.option("basePath", seg["path"]).parquet(seg["path"])
                if periods is not None:
                    df = df.where(F.col(seg["partition_by"]).isin(periods))
            else:
                df = reader.parquet(seg["path"])
            for column, since, until in [] if withdrawn else seg.get("without", []):
                df = df.where(~within(column, since, until))
            out = df if out is None else out.unionByName(df)
        return out

    def count(self, name: str, withdrawn: bool = False) -> int:
        return self.read(name, withdrawn=withdrawn).count()


def within(column: str, since: dt.datetime | str, until: dt.datetime | str) -> Column:
    """Whether a wall-clock time lies in [since, until); a NULL one doesn't."""
    low, high = (F.lit(str(x)).cast("timestamp_ntz") for x in (since, until))
    return F.coalesce((F.col(column) >= low) & (F.col(column) < high), F.lit(False))


def without(entry: dict, column: str, since: dt.datetime, until: dt.datetime) -> dict:
    """``entry`` with the rows withdrawn whose ``column`` lies in [since, until)."""
    span = [column, str(since), str(until)]
    segments = [{**x, "without": [*(y for y in x.get("without", []) if y != span), span]} for x in entry["segments"]]
    return {**entry, "segments": segments}


def _stored_schema(entry: dict):
    from pyspark.sql import types as T
    return T.StructType.fromJson(json.loads(entry["schema"]))


# ---------------------------------------------------------------- periods

def period_column(ts: str = "purchase_date"):
    """The storage period of a purchase time: a 2023 quarter, else the catch-all."""
    c = F.col(ts)
    out = None
    for name, lo, hi in model.QUARTERS:
        cond = (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(model.DEFAULT_PERIOD))


def periods_overlapping(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Periods that can hold a time in [start, end); the catch-all whenever the range leaves 2023."""
    out = []
    for name, lo, hi in model.QUARTERS:
        lo_t, hi_t = dt.datetime.fromisoformat(lo), dt.datetime.fromisoformat(hi)
        if start < hi_t and end > lo_t:
            out.append(name)
    first = dt.datetime.fromisoformat(model.QUARTERS[0][1])
    last = dt.datetime.fromisoformat(model.QUARTERS[-1][2])
    if start < first or end > last:
        out.append(model.DEFAULT_PERIOD)
    return out


def with_period(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("period", period_column("purchase_date"))


def time_range_scan(store: TableStore, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored transactions with start <= purchase_date < end, reading only overlapping periods."""
    lo, hi = (F.lit(str(x)).cast("timestamp_ntz") for x in (start, end))
    df = store.read("transactions", periods=periods_overlapping(start, end))
    return df.where((F.col("purchase_date") >= lo) & (F.col("purchase_date") < hi)).select(
        *model.TRANSACTIONS.columns)
