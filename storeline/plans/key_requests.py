"""Key-change jobs on a stored warehouse: deletes, re-keys and their reports.

Every job reads the current tables from the store, writes the changed
tables to new folders (transactions and discounts only if a request changes any) and publishes them, with both sales views and the request outcomes, in one
manifest switch, so readers move from the old warehouse to the new one at
once and no job overwrites a table it is reading. Outcomes are kept for good with the rows they changed, and a
request that has one is not applied again. Only one that was blocked may be, by the job that cascades to every child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.session import staged
from storeline import model
from storeline.operators import keys as K
from storeline.plans.warehouse import layout_of, next_id, retried, staged_views, stored_tables
from storeline.sources.storage import TableStore, with_period

OUTCOMES = "key_request_outcomes"
OUTCOME = T.StructType([*K.RESOLVED, *model.schema("cascades boolean, transactions bigint, discounts bigint")])
IDS = {"transactions": "transaction_id", "interactions": "interaction_id"}


def _publish(store: TableStore, tables: dict[str, DataFrame], changed: list[str], outcomes: DataFrame, base: int) -> None:
    entries, now = {}, stored_tables(store)
    for name in changed:
        df = with_period(tables[name]) if name == "transactions" else tables[name]
        seg = store.stage(name, df, **layout_of(name))
        kept = {k: v for k, v in store.entry(name).items() if k == "options"}
        if name in IDS:  # ids of deleted rows are never given again
            kept["last_id"] = next_id(store, name, IDS[name]) - 1
        entries[name] = TableStore.entry_of([seg], df.schema.json(), **kept)
        now[name] = store.spark.read.schema(tables[name].schema).parquet(seg.path)
    entries |= staged_views(store, now)
    if store.has(OUTCOMES):
        entries[OUTCOMES] = store.extended(OUTCOMES, outcomes)
    else:
        entries[OUTCOMES] = TableStore.entry_of([store.stage(OUTCOMES, outcomes)], outcomes.schema.json())
    store.publish(entries, after=base)


def _split(store: TableStore, requests: DataFrame, cascades: bool) -> tuple[DataFrame, DataFrame]:
    """Requests still to be applied, and the stored outcomes of the others."""
    if not store.has(OUTCOMES):
        return requests, store.spark.createDataFrame([], OUTCOME)
    known = store.read(OUTCOMES)
    if cascades:
        known = known.where("outcome != 'blocked' or cascades")
    # a blocked request that was applied later has two outcomes, of which the later one counts
    last = known.groupBy("request_id").agg(F.max_by(F.struct(*known.columns), F.col("outcome") != "blocked").alias("o")).select("o.*")
    return requests.join(last, "request_id", "left_anti"), last.join(requests.select("request_id"), "request_id", "left_semi")


def _apply(store: TableStore, requests: DataFrame, actions: tuple[str, ...], cascades: bool) -> DataFrame:
    """Apply requests and publish the changed warehouse; the outcomes of all of them, those applied before included."""
    base, tables = store.sequence(), stored_tables(store, lineage=True)
    requests, earlier = _split(store, requests, cascades)
    resolved = _resolve(tables, requests, actions, cascades)
    removed = K.removal_counts(resolved, tables)
    moved = K.transactions_per_key(tables["transactions"])
    outcomes = staged(
        resolved.join(removed, "request_id", "left").join(moved, ["entity", "origin"], "left")
        .select(*K.RESOLVED.fieldNames(), F.lit(cascades).alias("cascades"),
                F.when(F.col("outcome") == "rekeyed", F.col("n")).when(F.col("outcome") == "deleted", F.col("transactions_removed")).alias("transactions"),
                F.when(F.col("outcome") == "deleted", F.col("discounts_removed")).alias("discounts"))
        .fillna(0, ["transactions", "discounts"]))
    changed = K.apply_key_map(tables, K.key_map(resolved), cascade_all=cascades)
    names = [t.name for t in model.TABLES] if cascades else ["customers", "products", "transactions", "discounts"]
    if not outcomes.agg(F.sum("transactions")).first()[0]:  # no stored transaction has a changed key, nor has its discount
        names = [x for x in names if x not in ("transactions", "discounts")]
    _publish(store, changed, names, outcomes, base)
    return outcomes.unionByName(earlier)


def _resolve(tables, requests, actions, cascade_all):
    return staged(K.resolve_requests(requests, tables["customers"], tables["products"],
                                          tables["interactions"], tables["product_variants"], actions, cascade_all))


def cascade_delete(store: TableStore, requests: DataFrame) -> DataFrame:
    """Apply delete requests as the warehouse's references allow; one outcome row per request."""
    done = retried(lambda: _apply(store, requests.where(F.col("action") == "delete"), ("delete",), False))
    return done.select("request_id", "entity", F.col("old_key").alias("key"), "outcome",
                       F.col("transactions").alias("transactions_removed"), F.col("discounts").alias("discounts_removed"))


def cascade_update(store: TableStore, requests: DataFrame) -> DataFrame:
    """Apply re-key requests where nothing blocks them; one outcome row per request."""
    done = retried(lambda: _apply(store, requests.where(F.col("action") == "rekey"), ("rekey",), False))
    return done.select("request_id", "entity", "old_key", "new_key", "outcome", F.col("transactions").alias("transactions_changed"))


def apply_key_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    """Apply every request in order, cascading to all children; rows per table afterwards."""
    retried(lambda: _apply(store, requests, ("delete", "rekey"), True))
    after = stored_tables(store)
    out = None
    for t in model.TABLES:
        c = after[t.name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t.name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def blocking_references(store: TableStore) -> DataFrame:
    tables = stored_tables(store)
    return K.blocking_references(tables["customers"], tables["products"], tables["interactions"],
                                 tables["product_variants"])


#: Feeds that name customers, and the column that does.
CUSTOMER_COLUMNS = {"customer_feed": "customer_id", "activity_feed": "user_id", "lookup_pairs": "customer_id"}


def erase_customers(store: TableStore, requests: DataFrame, feeds: dict[str, DataFrame], out: str) -> DataFrame:
    """Write ``feeds`` to the new folder ``out`` without the customers that ``requests`` delete; rows per feed.

    ``store`` holds the warehouse as loaded from these feeds, before any request is applied. Feeds carry the keys that customers
    had then, so a customer who was re-keyed and later deleted is found by the first key. All other rows,
    those without a customer too, are written as they are.
    """
    resolved = _resolve(stored_tables(store), requests, ("delete", "rekey"), True)
    gone = K.key_map(resolved).where("entity = 'customer' and final is null").select(
        F.col("origin").cast("bigint").alias("erased"))
    counts = []
    for name, column in CUSTOMER_COLUMNS.items():
        path = f"{out.rstrip('/')}/{name}.parquet"
        feeds[name].join(gone, F.col(column) == F.col("erased"), "left_anti").write.parquet(path)
        before, left = feeds[name].count(), store.spark.read.parquet(path).count()
        counts.append((name, before, before - left, left))
    return store.spark.createDataFrame(counts, "feed string, rows_before bigint, rows_erased bigint, rows_left bigint")
