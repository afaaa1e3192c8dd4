"""The load: raw feeds to seven stored tables and two stored sales views.

Tables are written side by side, each to a fresh folder, and published one
by one, parents first, through the store's manifest. Every published entry records the
*run key* of the load that made it, a digest of the input files and the
settings. Running the load again with the same feeds finds its own run key
on the tables already published and redoes only the rest, so a load that
stopped part-way (between tables or inside one) ends with the tables one
uninterrupted run gives, ids included: the ids depend only on the data.
Changed feeds give a new run key and replace every table.

Read and write errors raise; nothing is logged and skipped.
"""

from __future__ import annotations

import hashlib
import json
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.session import staged, temporary_stages, together
from storeline import model
from storeline.operators import entities as E
from storeline.plans import marts as M
from storeline.sources.csv_feeds import check_headers, file_headers, read_csv_feed
from storeline.sources.feeds import Feeds
from storeline.sources.jdbc import replace_tables
from storeline.sources.storage import Segment, StoreChanged, TableStore, with_period

REJECTS = "rejects"
DELIVERIES = "deliveries"
REFUSED = "refused_files"
VERSION = "2"
#: Tables that a load writes at the same time.
WRITERS = 4


class LoadInterrupted(RuntimeError):
    """Raised by a deliberate stop (``interrupt_after``) to rehearse a restart."""


#: Steps of a plan that pass on every row of the files it reads, as it is.
_WHOLE = {"Relation", "Repartition", "RepartitionByExpression", "SubqueryAlias"}


def _reads_whole_files(df: DataFrame) -> bool:
    steps = df._jdf.queryExecution().analyzed().toString().splitlines()
    return all(re.match(r"[\s:+-]*(\w*)", step)[1] in _WHOLE for step in steps if step.strip())


def run_key(spark: SparkSession, feeds: Feeds, settings: dict | None = None) -> str:
    """A digest of what a load reads, and of its settings; the same in every process.

    Feeds that are whole tables of files are known by the path, length and modification time of every file, which
    Spark lists. Filtered or computed feeds are known by their rows.
    """
    parts = [VERSION, json.dumps(settings or {}, sort_keys=True)]
    for name, df in sorted(feeds.by_name().items()):
        if _reads_whole_files(df):  # the files' contents aren't read: only their listing is selected
            df = spark.read.format("binaryFile").load(df.inputFiles()).select("path", "length", "modificationTime")
        parts.append(f"{name}|{rows_digest(df)}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def rows_digest(df: DataFrame) -> str:
    """A digest of all rows, the same in whatever order they come."""
    mark = F.xxhash64(*df.columns)
    return str(tuple(df.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % 1_000_003)).first()))


def _schema_json(df: DataFrame) -> str:
    return df.schema.json()


def _write(store: TableStore, name: str, df: DataFrame, key: str | None, partitioned: bool = False) -> dict:
    if partitioned:
        df = with_period(df)
        seg = store.stage(name, df, partition_by="period", sort_within=("product_id", "purchase_date"))
    else:
        seg = store.stage(name, df)
    return TableStore.entry_of([seg], _schema_json(df), run=key)


def load_warehouse(spark: SparkSession, feeds: Feeds, out: str, interrupt_after: int | None = None,
                   settings: dict | None = None, options: E.LoadOptions = E.DEFAULT_OPTIONS) -> DataFrame:
    """Load the feeds into the store at ``out`` and report rows written and rejected per table.

    ``interrupt_after`` stops the load after that many tables have been
    published, with the next table's files written but not published (a
    rehearsal of a crash); run the load again to finish it.
    """
    store = TableStore(spark, out)
    key = run_key(spark, feeds, {**(settings or {}), "options": repr(options)})
    done = {n for n, e in store.manifest()["tables"].items() if e.get("run") == key}
    if done >= {REJECTS, DELIVERIES, *(t.name for t in model.TABLES), *model.VIEW_NAMES}:
        return load_report(store)

    due = [name for name in (REJECTS, DELIVERIES, *(t.name for t in model.TABLES)) if name not in done]
    with temporary_stages(spark):
        wh = E.build_warehouse(feeds.customer, feeds.product, feeds.activity, options=options, lineage=True)
        frames = {**wh.tables(), REJECTS: wh.rejects, DELIVERIES: delivered(feeds.activity)}

        def write(name: str) -> dict:
            # Discounts come from the transactions this run stored.
            df = E.build_discounts(store.read("transactions"), options.no_code_values) if name == "discounts" else frames[name]
            return _write(store, name, df, key, partitioned=(name == "transactions")) | {"options": asdict(options)}

        with ThreadPoolExecutor(WRITERS) as pool:
            written = {name: pool.submit(write, name) for name in due[:None if interrupt_after is None else interrupt_after + 1] if name != "discounts"}
            for published, name in enumerate(due):
                entry = write(name) if name == "discounts" else written[name].result()
                if interrupt_after is not None and published >= interrupt_after:
                    raise LoadInterrupted(f"stopped before publishing {name}")
                store.publish({name: entry})
    refresh_sales_views(store, run=key, skip_if_run=True)
    return load_report(store)


def load_report(store: TableStore) -> DataFrame:
    """Rows stored and rows rejected per warehouse table."""
    rejected = store.read(REJECTS).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    counts = None
    for t in model.TABLES:
        c = store.read(t.name).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(t.name).alias("table_name"), "rows_written")
        counts = c if counts is None else counts.unionByName(c)
    return (counts.join(rejected, "table_name", "left")
            .select("table_name", "rows_written", F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected")))


def stored_tables(store: TableStore, lineage: bool = False) -> dict[str, DataFrame]:
    """The seven tables with their declared columns, and with ``lineage`` the delivery time of their activity line."""
    tables = {t.name: store.read(t.name) for t in model.TABLES}
    return {t.name: tables[t.name].select(*t.columns, *[x for x in tables[t.name].columns if lineage and x == E.LINEAGE])
            for t in model.TABLES}


def refresh_sales_views(store: TableStore, run: str | None = None, skip_if_run: bool = False) -> DataFrame:
    """Rebuild both sales views from the stored tables and publish the new snapshots together."""
    if skip_if_run and run and all(store.has(v) and store.entry(v).get("run") == run for v in model.VIEW_NAMES):
        return view_report(store)
    store.publish(staged_views(store, stored_tables(store), run))
    return view_report(store)


def staged_views(store: TableStore, tables: dict[str, DataFrame], run: str | None = None) -> dict[str, dict]:
    """Entries of both sales views over ``tables``, written but not yet published."""
    views = {
        "top_selling_products": M.top_selling_products(tables["transactions"], tables["products"], ordered=False),
        "customer_sales_summary": M.customer_sales_summary(tables["customers"], tables["transactions"]),
    }
    segments = together(*(lambda name=name, df=df: store.stage(name, df) for name, df in views.items()))
    return {name: TableStore.entry_of([segment], _schema_json(df), run=run) for (name, df), segment in zip(views.items(), segments)}


def view_report(store: TableStore) -> DataFrame:
    """Rows and total count (sales or transactions) of both stored views."""
    top = store.read("top_selling_products").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").cast("bigint").alias("total_count")).select(
        F.lit("top_selling_products").alias("view_name"), "row_count", "total_count")
    summ = store.read("customer_sales_summary").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_transactions").cast("bigint").alias("total_count")).select(
        F.lit("customer_sales_summary").alias("view_name"), "row_count", "total_count")
    return top.unionByName(summ)


def resume_load(spark: SparkSession, feeds: Feeds, out: str) -> DataFrame:
    """Finish (or confirm) the load of ``feeds`` at ``out``; the same as running ``load_warehouse`` again."""
    return load_warehouse(spark, feeds, out)


def quarter_partition_report(store: TableStore) -> DataFrame:
    """Per stored period: rows and the earliest and latest purchase time."""
    return store.read("transactions").groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"), F.min("purchase_date").alias("min_purchase_date"),
        F.max("purchase_date").alias("max_purchase_date"))


def publish_to_database(store: TableStore, url: str, properties: dict[str, str] | None = None, **options) -> DataFrame:
    """Write the whole stored warehouse to the database's seven keyed tables, replacing an earlier load; a report per table."""
    return replace_tables(stored_tables(store), url, properties, **options)


def store_transactions(store: TableStore, transactions: DataFrame, run: str | None = None) -> None:
    """Store transactions under their quarter periods and publish them."""
    stored = with_period(transactions)
    seg: Segment = store.stage("transactions", stored, partition_by="period",
                               sort_within=("product_id", "purchase_date"))
    store.publish({"transactions": TableStore.entry_of([seg], _schema_json(stored), run=run)})


def store_with_rejects(store: TableStore, name: str, rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Store one table, transactions under their quarter periods, with its refused rows and their reasons beside it."""
    store.publish({name: _write(store, name, rows, None, partitioned=(name == "transactions")),
                   REJECTS: _write(store, REJECTS, rejects, None)})
    return store.read(name).select(*rows.columns)


def delivered(activity_feed: DataFrame) -> DataFrame:
    """The deliveries (file and arrival time) an activity feed holds."""
    return activity_feed.select("source_file", "delivered_at").distinct()


def next_id(store: TableStore, table: str, column: str) -> int:
    """One more than any id that ``table`` has held since it was loaded, rows that are gone included."""
    top = store.read(table, withdrawn=True).agg(F.max(column)).first()[0]
    return max(top or 0, store.entry(table).get("last_id", 0)) + 1


def stored_options(store: TableStore) -> E.LoadOptions:
    """The rules that the warehouse was loaded with."""
    saved = store.entry("transactions").get("options", {})
    return E.LoadOptions(**{k: tuple(v) if isinstance(v, list) else v for k, v in saved.items()})


def changed_entry(entry: dict) -> dict:
    """``entry`` without its load's key, so that the next load of the same feeds replaces the changed table, and without its layout."""
    return {k: v for k, v in entry.items() if k not in ("run", "layout")}


def retried(change, attempts: int = 5):
    """The outcome of ``change``, run anew from the latest tables whenever another job has published some meanwhile."""
    for left in reversed(range(attempts)):
        try:
            return change()
        except StoreChanged:
            if not left:
                raise


def append_activity(store: TableStore, customer_feed: DataFrame, activity: DataFrame) -> DataFrame:
    """Append a later activity delivery to a stored warehouse; report the sales-view changes.

    Deliveries (source_file, delivered_at) already stored are skipped, so
    appending the same delivery twice changes nothing. New transactions and
    interactions are numbered after the stored maximum by the usual order;
    discounts come from the new transactions only. The rules are those the
    warehouse was loaded with. The new segments, the
    delivery list and both updated views are published in one switch, and the
    changed tables no longer count as the outcome of the load, so a later load replaces them.
    Two appends at once both arrive: the one that publishes last numbers its rows again.
    """
    return retried(lambda: _append_activity(store, customer_feed, activity))


def _append_activity(store: TableStore, customer_feed: DataFrame, activity: DataFrame) -> DataFrame:
    base, options = store.sequence(), stored_options(store)
    fresh = staged(activity.join(store.read(DELIVERIES), ["source_file", "delivered_at"], "left_anti"))
    if fresh.isEmpty():
        return view_report(store).select("view_name", F.lit(0).cast("bigint").alias("rows_changed"),
                                         "row_count", "total_count")
    tables = stored_tables(store)
    additions = activity_rows(store, fresh, customer_feed, tables["customers"], tables["products"], options)
    entries = {name: changed_entry(store.extended(name, df, **layout_of(name))) for name, df in additions.items()}
    views, report = incremental_views(store, additions["transactions"], tables["customers"], tables["products"])
    store.publish(entries | views, after=base)
    return report


def layout_of(name: str) -> dict:
    """How a table's rows are laid out in its files."""
    return {"partition_by": "period", "sort_within": ("product_id", "purchase_date")} if name == "transactions" else {}


def activity_rows(store: TableStore, activity: DataFrame, customer_feed: DataFrame, customers: DataFrame,
                  products: DataFrame, options: E.LoadOptions) -> dict[str, DataFrame]:
    """What activity lines add to each stored table, numbered after all stored rows."""
    joined = E.numbered_activity(E.joined_activity(activity, customer_feed, customers, products, options), activity, options,
                                 next_id(store, "transactions", "transaction_id"), next_id(store, "interactions", "interaction_id"))
    transactions, t_rej = E.transactions_from(joined, lineage=True)
    interactions, i_rej = E.interactions_from(joined, type_from_feed=options.interaction_type_from_feed, lineage=True)
    transactions = staged(with_period(transactions))
    return {
        "transactions": transactions, "interactions": interactions,
        "discounts": E.build_discounts(transactions, options.no_code_values),
        REJECTS: E.undated_rejects(activity, lineage=True).unionByName(t_rej).unionByName(i_rej),
        DELIVERIES: delivered(activity),
    }


def incremental_views(store: TableStore, new_transactions: DataFrame, customers: DataFrame,
                      products: DataFrame) -> tuple[dict[str, dict], DataFrame]:
    """Both sales views updated from new transactions alone: new snapshot entries and a change report.

    Each view row is (old row) + (aggregate of the new rows for its key);
    revenue sums skip NULLs, so a side with none leaves the other as it is.
    """
    def add(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    new_p = new_transactions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("d_sales"), F.sum("purchase_amount_usd").alias("d_rev"))
    new_p = new_p.join(products.select("product_id", "product_name", "brand_name", "category"), "product_id")
    old_p = store.read("top_selling_products")
    top = (old_p.join(new_p, ["product_id"], "full")
           .select("product_id",
                   F.coalesce(old_p["product_name"], new_p["product_name"]).alias("product_name"),
                   F.coalesce(old_p["brand_name"], new_p["brand_name"]).alias("brand_name"),
                   F.coalesce(old_p["category"], new_p["category"]).alias("category"),
                   (F.coalesce("total_sales", F.lit(0)) + F.coalesce("d_sales", F.lit(0))).alias("total_sales"),
                   add(F.col("total_revenue"), F.col("d_rev")).cast("decimal(20,2)").alias("total_revenue"),
                   F.col("d_sales").isNotNull().alias("_changed")))
    new_c = new_transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("d_n"), F.sum("purchase_amount_usd").alias("d_spent"))
    new_c = new_c.join(customers.select("customer_id", "age", "gender", "location", "review_rating"), "customer_id")
    old_c = store.read("customer_sales_summary")
    summ = (old_c.join(new_c, ["customer_id"], "full")
            .select("customer_id", F.coalesce(old_c["age"], new_c["age"]).alias("age"),
                    F.coalesce(old_c["gender"], new_c["gender"]).alias("gender"),
                    F.coalesce(old_c["location"], new_c["location"]).alias("location"),
                    (F.coalesce("total_transactions", F.lit(0)) + F.coalesce("d_n", F.lit(0))).alias(
                        "total_transactions"),
                    add(F.col("total_spent"), F.col("d_spent")).cast("decimal(20,2)").alias("total_spent"),
                    F.coalesce("avg_review_rating", "review_rating").alias("avg_review_rating"),
                    F.col("d_n").isNotNull().alias("_changed")))
    entries, reports = {}, []
    for name, df, total in (("top_selling_products", top, "total_sales"),
                            ("customer_sales_summary", summ, "total_transactions")):
        df = staged(df)
        body = df.drop("_changed")
        seg = store.stage(name, body)
        entries[name] = TableStore.entry_of([seg], _schema_json(body))
        reports.append(df.agg(F.count(F.when(F.col("_changed"), 1)).alias("rows_changed"),
                              F.count(F.lit(1)).alias("row_count"),
                              F.sum(total).cast("bigint").alias("total_count"))
                       .select(F.lit(name).alias("view_name"), "rows_changed", "row_count", "total_count"))
    return entries, reports[0].unionByName(reports[1])


def load_from_csv(spark: SparkSession, customers: str, products: str, activity: str, out: str,
                  options: E.LoadOptions = E.DEFAULT_OPTIONS) -> DataFrame:
    """Load the shop's CSV exports from three folders into the store at ``out``; the same report as ``load_warehouse``.

    Files that lack a required header are not loaded; they are listed with their missing headers in the
    store's ``refused_files`` table. Empty fields are NULL.
    """
    folders = {"customer_feed": customers, "product_feed": products, "activity_feed": activity}
    feeds, refused = [], None
    for feed, folder in folders.items():
        headers = staged(file_headers(spark, folder), "headers")
        df = read_csv_feed(spark, feed, folder, headers)
        feeds.append(df.select(*(F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in df.dtypes)))
        bad = check_headers(spark, feed, folder, headers).where("status = 'rejected'").select("file_name", "feed", "missing")
        refused = bad if refused is None else refused.unionByName(bad)
    report = load_warehouse(spark, Feeds(*feeds), out, options=options)
    store = TableStore(spark, out)
    store.publish({REFUSED: TableStore.entry_of([store.stage(REFUSED, refused)], _schema_json(refused))})
    return report


def reset_warehouse(store: TableStore) -> DataFrame:
    """Replace the seven tables and both views by empty ones; their columns, and the rows before and after.

    Refused rows and the list of deliveries go too, so that all feeds can be appended anew, with ids from 1.
    """
    schemas = {t.name: t.schema for t in model.TABLES}
    rows, before = [], {name: store.count(name) if store.has(name) else 0 for name in (*schemas, *model.VIEW_NAMES)}
    options = {"options": store.entry("transactions").get("options", {})} if store.has("transactions") else {}
    lineage = T.StructField(E.LINEAGE, T.TimestampNTZType())
    for name in ("transactions", "interactions", "discounts"):
        schemas[name] = T.StructType([*schemas[name], lineage])
    schemas["transactions"].add("period", "string")
    schemas[REJECTS] = T.StructType([*(T.StructField(x, T.StringType()) for x in E.REJECT_COLUMNS), lineage])
    schemas[DELIVERIES] = T.StructType([T.StructField("source_file", T.StringType()), lineage])
    empty = {name: store.spark.createDataFrame([], schema) for name, schema in schemas.items()}
    entries = {name: TableStore.entry_of([store.stage(name, df)], _schema_json(df), **options) for name, df in empty.items()}
    store.publish(entries | staged_views(store, empty))
    for name, count in before.items():
        df = store.read(name)
        columns = model.TABLE_BY_NAME[name].columns if name in model.TABLE_BY_NAME else df.columns
        rows.append((name, columns, count, df.count()))
    return store.spark.createDataFrame(rows, "table_name string, column_names array<string>, rows_before bigint, rows_after bigint")
