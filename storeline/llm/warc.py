"""WARC archives of web pages: a deterministic sharded writer and a reader.

Records are sorted by page id and cut into shards wherever the bytes before a page pass another multiple of the shard size. So
shards are even whatever the ids, and the same pages give the same files, byte for byte, on any cluster. Each task writes its shard's records in order and
starts a new file when the compressed size passes a limit. Headers and digests are made anew for every record.
Files get their final names only after all shards are written; what failed attempts left is removed. The manifest lists exactly
those files and lies beside them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.words import chunks
from storeline.session import fresh_dir, staged

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Payloads from this size on are stored once; later records of the same payload only refer to the first.
LEAST_SHARED_BYTES = 100
#: Headers and such that each record adds to its payload, about.
RECORD_BYTES = 500
TEMPORARY = ".unfinished-"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the manifest: file, records, bytes.

    ``folder`` must be new and in storage that all executors reach; by default it lies in the session's shared folder.
    NULL html is an empty payload. Of equal payloads of 100 bytes or more, the one with the smallest page id is a
    response and the others are revisits of it. Rows without an id come first and are responses. Other columns are left out.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    source = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    light = staged(source.select("page_id", F.octet_length("html").cast("bigint").alias("size"), F.sha2("html", 256).alias("digest")), "payloads")
    first = (light.where((F.col("size") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"))
    revisits = (light.where("page_id is not null").join(first, "digest").where("page_id != refers_to")
                .select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "refers_to").distinct())
    rows = revisits.unionByName(source.withColumn("refers_to", F.lit(None).cast("bigint")))
    # a page's reference, if it has one, comes just before its row, so the html is shuffled once and never joined
    ordered = _with_shard(rows, light).repartition("shard").sortWithinPartitions(
        "shard", "page_id", F.col("refers_to").isNull(), "url", F.xxhash64("html"))
    written = staged(ordered.select("shard", "page_id", "url", "html", "refers_to").mapInArrow(
        _writer(folder, date), "file string, temporary string, records bigint, bytes bigint"), "manifest")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, path = _open(folder)
                if files.get_file_info(f"{path}/{temporary}").type.name == "File":
                    files.move(f"{path}/{temporary}", f"{path}/{file}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{x}" for x in batch.column(0).to_pylist()], pa.string()), *batch.columns[2:]], ["file", "records", "bytes"])

    files = written.repartition(max(1, written.count() // 64)).mapInArrow(publish, "file string, records bigint, bytes bigint")
    files.write.parquet(f"{folder}/manifest")
    _remove_temporary(folder)
    return pages.sparkSession.read.schema(files.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the files that a manifest lists; digests are worked out again and compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for file in batch.column(0).to_pylist():
                files, path = _open(file)
                with files.open_input_stream(path, compression=None) as stream:
                    for rows in _batched(_records(stream)):
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(
                            [(x, pa.int64() if "bigint" in y else pa.string()) for x, y in zip(names, RECORD.split(", "))]))

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(run, RECORD)  # a task for each file


def _remove_temporary(folder: str) -> None:
    """Delete the unfinished files of this run's failed attempts; the folder was new when the run began."""
    from pyarrow import fs
    files, path = _open(folder)
    for file in files.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if file.base_name.startswith(TEMPORARY):
            files.delete_file(file.path)


def _open(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path)


def _with_shard(rows: DataFrame, light: DataFrame) -> DataFrame:
    """``rows`` with the shard of each page id. Numbers rise with the ids, so shards in their order hold all pages in theirs."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = light.where("page_id is not null").groupBy("page_id").agg(F.sum(F.col("size") + RECORD_BYTES).alias("size"))
    ranged = staged(sized.repartitionByRange(parts, "page_id").withColumn("part", F.spark_partition_id()), "ranged")
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts_before = ranged.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before_part), F.lit(0)).alias("before"))
    upto = F.sum("size").over(Window.partitionBy("part").orderBy("page_id"))
    shard = F.expr(f"(before + upto - size) div {SHARD_BYTES}")
    starts = (ranged.withColumn("upto", upto).join(F.broadcast(parts_before), "part")
              .groupBy(shard.alias("shard")).agg(F.min("page_id").alias("start")))
    # eight bytes for each shard of 64 MB reach the driver
    bounds = np.sort(starts.select("start").toArrow().column(0).to_numpy())

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        place = np.zeros(len(ids), np.int32)
        place[known] = np.searchsorted(bounds, ids[known].astype("int64"), side="right") - 1
        return pd.Series(place)

    return rows.withColumn("shard", shard_of(F.col("page_id").cast("string")))


# ---------------------------------------------------------------- records

def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{name}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {refers_to}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        files.create_dir(path)
        attempt, out, done = uuid.uuid4().hex, None, []
        shard, number, records, size, reference = None, 0, 0, 0, None

        def close() -> None:
            nonlocal out
            if out:
                out.close()
                done.append((f"{shard:07d}-{number:04d}.warc.gz", f"{TEMPORARY}{attempt}-{shard}-{number}", records, size))
                out = None

        for rows, block in chunks(batches, "html"):
            shards, ids, urls, refers = (rows.column(i).to_pylist() for i in (0, 1, 2, 4))
            for i in range(block.count):
                if refers[i] is not None:
                    reference = (ids[i], block.text(i).decode(), refers[i])
                    continue
                if shards[i] != shard or size >= FILE_BYTES:
                    close()
                    number = number + 1 if shards[i] == shard else 0
                    shard, records, size = shards[i], 0, 0
                    out = files.open_output_stream(f"{path}/{TEMPORARY}{attempt}-{shard}-{number}", compression=None)
                payload = block.text(i)
                same = reference and reference[:2] == (ids[i], hashlib.sha256(payload).hexdigest())
                record = _record(ids[i], urls[i], payload, reference[2] if same else None, date)
                out.write(record)
                records, size = records + 1, size + len(record)
        close()
        columns = list(zip(*done)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 2)],
                                         ["file", "temporary", "records", "bytes"])
    return run


def _records(stream) -> Iterator[dict]:
    """Records of a file of one gzip member each."""
    rest = b""
    while rest or (rest := stream.read(1 << 16)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(1 << 16)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
        number = {x: int(fields[x]) if x in fields else None for x in ("X-Page-ID", "X-Refers-To-Page-ID")}
        yield {"page_id": number["X-Page-ID"], "url": fields.get("WARC-Target-URI"), "payload_bytes": int(http.rpartition(b": ")[2]),
               "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number["X-Refers-To-Page-ID"],
               "payload": None if revisit else payload.decode()}


def _batched(records: Iterator[dict], most: int = 16 << 20) -> Iterator[list[dict]]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += record["payload_bytes"] + 500
        if size > most:
            yield rows
            rows, size = [], 0
    yield rows
