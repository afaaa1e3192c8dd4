"""Writing a warehouse's stored tables anew, so that readers open few files and skip those that they don't need.

Appends leave many small files, and withdrawn rows stay in theirs. Compaction keeps every row that readers see, with its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeline.plans import warehouse as W
from storeline.sources.storage import TableStore

#: Transactions lie by customer and product within their period, so files hold few customers each. The last column splits a customer
#: and product that hold a large share of all rows.
TRANSACTION_LAYOUT = ("period", "customer_id", "product_id", "transaction_id")
IDS = {"transactions": "transaction_id", "interactions": "interaction_id"}


#: How much of the old files goes into a new one.
FILE_BYTES = 128 << 20


def files_for(rows: DataFrame) -> int:
    """How many files of about ``FILE_BYTES`` hold what the files behind ``rows`` do; only their listing is read."""
    sizes = rows.sparkSession.read.format("binaryFile").load(rows.inputFiles()).select("length")
    return -(-(sizes.agg({"length": "sum"}).first()[0] or 1) // FILE_BYTES)


def compact_warehouse(store: TableStore, files: int | None = None) -> DataFrame:
    """Compact every table and view that was appended to or has withdrawn rows, and lay transactions out by customer; one row per table.

    ``files`` is the number of ranges that transactions are cut into; by default Spark sizes the files. All tables switch together.
    Compacted tables are left alone until they change again. Old files stay for readers that began before.
    """
    return W.retried(lambda: _compact(store, files))


def _compact(store: TableStore, files: int | None) -> DataFrame:
    manifest = store.manifest()
    entries, counts = {}, {}
    for name, entry in sorted(manifest["tables"].items()):
        rows = store.read(name)
        stored, kept = store.count(name, withdrawn=True), rows.count()
        counts[name] = len(rows.inputFiles()), stored - kept, kept
        layout = list(TRANSACTION_LAYOUT) if name == "transactions" else []
        if len(entry["segments"]) == 1 and stored == kept and entry.get("layout", []) == layout:
            continue
        if layout:
            rows = rows.repartitionByRange(*([files] if files else []), *layout)
            segment = store.stage(name, rows, partition_by=layout[0], sort_within=tuple(layout[1:]))
        else:
            segment = store.stage(name, rows.coalesce(files_for(rows)))
        extra = {k: v for k, v in entry.items() if k not in ("segments", "schema")} | {"layout": layout}
        if name in IDS:  # ids of rows that go for good aren't given again
            extra["last_id"] = W.next_id(store, name, IDS[name]) - 1
        entries[name] = TableStore.entry_of([segment], entry["schema"], **extra)
    if entries:
        store.publish(entries, after=manifest["sequence"])
    report = [(name, before, len(store.read(name).inputFiles()), removed, kept) for name, (before, removed, kept) in counts.items()]
    return store.spark.createDataFrame(
        report, "table_name string, files_before bigint, files_after bigint, rows_removed bigint, rows_kept bigint")
