"""Where jobs keep intermediate and published data.

Everything a job writes goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder. Only
when a session names no such folder (a test or a laptop) is a local one set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How Parquet files are compressed: ids are random digits, which take half the room that Spark's default gives them.
COMPRESSION = "zstd"
#: Folders staged since the innermost ``temporary_stages`` began; None outside of any.
_STAGES: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables, set if the session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="storeline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def staged(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` computed once into a Parquet table in the shared folder, and read back from there.

    Later plans read only the columns they need, and a lost executor never
    re-runs the plan that made the rows.
    """
    path = fresh_dir(df.sparkSession, label)
    if (stages := _STAGES.get()) is not None:
        stages.append(path)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``staged`` writes meanwhile, for jobs that have stored their outcome by then."""
    token = _STAGES.set([])
    try:
        yield
    finally:
        for path in _STAGES.get():
            fs, hpath = hadoop_fs(spark, path)
            fs.delete(hpath, True)
        _STAGES.reset(token)


def together(*steps: Callable[[], object]) -> list:
    """The outcomes of independent steps run at the same time, so that one's last tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [x.result() for x in [pool.submit(copy_context().run, step) for step in steps]]


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A staged table of a few narrow columns, marked for broadcast if it has no more than ``rows`` rows.

    A larger one is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= rows else df
