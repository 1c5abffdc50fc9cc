"""Jobs of the shop lake, each a function of ``(spark, folder)``.

``folder`` holds the raw inputs as Parquet tables (``raw_products``,
``raw_orders``, ``raw_order_items``, ``bucket_objects``, ``catalog_entries``).
Jobs that write (loads, rejects, merges) take a fresh lake root under the
session's shared checkpoint directory. Every job returns a DataFrame and
leaves collecting it to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions import cells
from lakeloom.operators import health, lifecycle, rejects, tables
from lakeloom.operators.datasets import (
    DATASETS,
    FILE_MODIFIED_AT,
    LOAD_ORDER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    type_cells,
)
from lakeloom.operators.validation import FAILED_RULES, IS_VALID, tag_rules
from lakeloom.plans import history, recovery, reorders, reports, versions, withdrawal
from lakeloom.plans.loading import (
    curated_table,
    load_all,
    read_audit,
    table_def,
)
from lakeloom.sources.raw import read_all_raw, read_catalog, read_listing, read_raw
from lakeloom.streaming import revenue
from lakeloom.workspace import LakeLayout, RunInfo, instant, new_lake_root, utc_datetime

# Clock of the health and lifecycle reports over the published lake.
REPORT_NOW = utc_datetime("2025-07-03 00:00:00")
# Run time of the archive plan.
ARCHIVE_RUN_AT = utc_datetime("2025-07-03 02:00:00")
# Files written before this instant form the earlier batch, the rest the later one.
LATER_BATCH_FROM = utc_datetime("2025-05-15 00:00:00")
# Where the published curated tables live.
PUBLISHED_ROOT = "s3://shop-lake-data-0417"
PUBLISHED_DATABASE = "shop_lake"
# Deliveries written in this time were faulty.
FAULTY_FROM, FAULTY_TO = utc_datetime("2025-05-15 00:00:00"), utc_datetime("2025-06-10 00:00:00")


def _lake(spark: SparkSession, label: str) -> LakeLayout:
    return LakeLayout(new_lake_root(spark, label))


# ------------------------------------------------------------------ cell parsing


def _distinct_cells(raws: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    parts = [df.select(F.col(c).alias("cell")) for df, cols in raws for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.filter(F.col("cell").isNotNull()).distinct()


def parse_id_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct id cell of the workbooks and its 64-bit key."""
    c = _distinct_cells(
        [
            (read_raw(spark, folder, "orders"), ["order_num", "order_id", "user_id"]),
            (read_raw(spark, folder, "order_items"), ["id", "order_id", "user_id", "product_id"]),
        ]
    )
    return c.select("cell", cells.parse_long(F.col("cell")).alias("value"))


def parse_int_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cart-position and reorder-flag cell and its 32-bit value."""
    c = _distinct_cells([(read_raw(spark, folder, "order_items"), ["add_to_cart_order", "reordered"])])
    return c.select("cell", cells.parse_int(F.col("cell")).alias("value"))


def parse_number_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct amount and day-gap cell and its double value."""
    c = _distinct_cells(
        [
            (read_raw(spark, folder, "orders"), ["total_amount"]),
            (read_raw(spark, folder, "order_items"), ["days_since_prior_order"]),
        ]
    )
    return c.select("cell", cells.parse_double(F.col("cell")).alias("value"))


def parse_timestamp_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order timestamp cell, its instant and canonical text."""
    c = _distinct_cells(
        [(read_raw(spark, folder, "orders"), ["order_timestamp"]), (read_raw(spark, folder, "order_items"), ["order_timestamp"])]
    )
    p = cells.parse_timestamp(F.col("cell"))
    return c.select("cell", p["ts"].alias("order_ts"), p["text"].alias("normalized"))


def parse_date_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order date cell and the partition date it gives."""
    c = _distinct_cells([(read_raw(spark, folder, "orders"), ["date"]), (read_raw(spark, folder, "order_items"), ["date"])])
    p = cells.parse_date(F.col("cell"))
    return c.select("cell", p["date"].alias("order_date"), p["text"].alias("normalized"))


# ------------------------------------------------------------------ typing and rules


def _typed(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    spec = DATASETS[dataset]
    return type_cells(read_raw(spark, folder, dataset), spec).select(
        *spec.column_names, SOURCE_FILE, FILE_MODIFIED_AT
    )


def read_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows typed against the declared four-column schema."""
    return _typed(spark, folder, "products")


def read_order_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows typed into the declared order schema with order_ts and order_date."""
    return _typed(spark, folder, "orders")


def read_item_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Order-item rows typed into the declared item schema with order_ts and order_date."""
    return _typed(spark, folder, "order_items")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each dataset's raw table has each required column."""
    rows = reports.required_columns_report(read_all_raw(spark, folder))
    return spark.createDataFrame(rows, "dataset string, column_name string, present boolean")


def _validated(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    spec = DATASETS[dataset]
    tagged = tag_rules(type_cells(read_raw(spark, folder, dataset), spec), spec)
    return tagged.select(*spec.column_names, SOURCE_FILE, FAILED_RULES, IS_VALID)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows with the rules each fails."""
    return _validated(spark, folder, "products")


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows with the rules each fails."""
    return _validated(spark, folder, "orders")


def validate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order-item rows with the rules each fails, parents not looked at."""
    return _validated(spark, folder, "order_items")


# ------------------------------------------------------------------ reports over a load


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per order date of the curated orders, NULL date last."""
    orders = reports.prepare_batch(read_raw(spark, folder, "orders"), ORDERS)
    return reports.daily_revenue(orders.survivors)


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines whose product, or else order, was not loaded."""
    prepared = reports.prepare_all(read_all_raw(spark, folder))
    return reports.orphan_items(prepared["order_items"])


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per dataset and rule, and their share of raw rows."""
    raws = read_all_raw(spark, folder)
    return reports.reject_summary(reports.prepare_all(raws, materialize=True), raws)


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that arrive with different valid rows in the same file."""
    return reports.conflicting_duplicates(reports.prepare_all(read_all_raw(spark, folder), materialize=True))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, rejected and keys kept per dataset and file arrival."""
    return reports.load_metrics(reports.prepare_all(read_all_raw(spark, folder)))


def arrival_batches(spark: SparkSession, folder: str) -> DataFrame:
    """File arrivals in the order an arrival-driven load processes them."""
    return reports.arrivals(read_all_raw(spark, folder))


def _batches(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    raws = read_all_raw(spark, folder)
    cut = instant(LATER_BATCH_FROM)
    early = {k: v.filter(F.col(FILE_MODIFIED_AT) < cut) for k, v in raws.items()}
    late = {k: v.filter(F.col(FILE_MODIFIED_AT) >= cut) for k, v in raws.items()}
    return early, late


def _orders_before_after(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    early, late = _batches(spark, folder)
    before = reports.prepare_batch(early["orders"], ORDERS).survivors
    source = reports.prepare_batch(late["orders"], ORDERS).survivors
    after = reports.merged_state(before, source, "order_id")
    return before, source, after


def touched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Order-date partitions the later batch rewrites, with rows before and after."""
    before, source, after = _orders_before_after(spark, folder)
    touched = reports.touched_partitions(before, source, "order_id", "order_date")
    counts = reports.partition_counts(before, after, touched, "order_date")
    return counts.select("order_date", "rows_before", "rows_after")


def partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose order date changed with the later batch."""
    before, _, after = _orders_before_after(spark, folder)
    return reports.partition_moves(before, after, "order_id", "order_date")


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the later batch changed: old and new totals and timestamps."""
    before, source, _ = _orders_before_after(spark, folder)
    changed = reports.changed_rows(before, source, "order_id", ORDERS.column_names[:1] + ORDERS.column_names[2:])
    return changed.select(
        "order_id",
        F.col("old_total_amount").alias("old_total"),
        F.col("new_total_amount").alias("new_total"),
        "old_order_ts",
        "new_order_ts",
    )


def revenue_change_by_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders before and after the later batch on each touched date."""
    before, source, after = _orders_before_after(spark, folder)
    touched = reports.touched_partitions(before, source, "order_id", "order_date")
    counts = reports.partition_counts(before, after, touched, "order_date", "total_amount")
    return counts.select(
        "order_date",
        F.coalesce(F.col("value_before"), F.lit(0)).cast("double").alias("revenue_before"),
        F.coalesce(F.col("value_after"), F.lit(0)).cast("double").alias("revenue_after"),
        F.col("rows_before").alias("orders_before"),
        F.col("rows_after").alias("orders_after"),
    )


# ------------------------------------------------------------------ health and lifecycle


def latest_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Newest commit time of each required curated table, from the bucket listing."""
    commits = health.commits_from_listing(read_listing(spark, folder))
    return health.latest_commit(commits, health.required_frame(spark))


def catalog_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each required table is registered in the production database."""
    return health.catalog_presence(read_catalog(spark, folder), health.required_frame(spark))


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age in hours of each required table's newest commit, and whether it is stale."""
    return health.table_freshness(latest_commit(spark, folder), REPORT_NOW)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the publication gate per required table and the failing class."""
    latest = latest_commit(spark, folder)
    presence = catalog_presence(spark, folder)
    fresh = health.table_freshness(latest, REPORT_NOW)
    return health.quality_gate(latest, presence, fresh)


def archive_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone files to archive and their archive keys."""
    return lifecycle.archive_plan(read_listing(spark, folder), ARCHIVE_RUN_AT)


def archive_report_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Total archived and the first twenty archived keys."""
    return lifecycle.report_sample(archive_plan(spark, folder))


def retention_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Archived files and rejects past their retention."""
    return lifecycle.retention_expiry(read_listing(spark, folder), REPORT_NOW)


def unread_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone files that no load read."""
    raws = read_all_raw(spark, folder)
    read_files = raws["products"].select(SOURCE_FILE)
    for name in ("orders", "order_items"):
        read_files = read_files.union(raws[name].select(SOURCE_FILE))
    return lifecycle.unread_files(read_listing(spark, folder), read_files)


# ------------------------------------------------------------------ physical loads


def _load(spark: SparkSession, folder: str, label: str, datasets: tuple[str, ...]) -> tuple[LakeLayout, RunInfo]:
    lake = _lake(spark, label)
    run = RunInfo()
    raws = read_all_raw(spark, folder)
    load_all(spark, raws, lake, run, datasets)
    return lake, run


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load product rows into the curated products table and return it."""
    lake, _ = _load(spark, folder, "load_products", ("products",))
    return curated_table(spark, lake, "products")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load order rows into the curated orders table and return it."""
    lake, _ = _load(spark, folder, "load_orders", ("orders",))
    return curated_table(spark, lake, "orders")


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load products and orders, then order items against them; return the items table."""
    lake, _ = _load(spark, folder, "load_order_items", LOAD_ORDER)
    return curated_table(spark, lake, "order_items")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three datasets and return the product pairs that orders share."""
    return reports.bought_together(load_order_items(spark, folder))


def _rejects_of(spark: SparkSession, lake: LakeLayout, dataset: str) -> DataFrame:
    spec = DATASETS[dataset]
    return rejects.read_rejects(spark, lake.rejects_path(dataset), rejects.reject_ddl(list(spec.columns)))


def reject_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load products and return the quarantined rows read back from the rejects zone."""
    lake, _ = _load(spark, folder, "reject_products", ("products",))
    return _rejects_of(spark, lake, "products")


def reject_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders and return the quarantined rows read back from the rejects zone."""
    lake, _ = _load(spark, folder, "reject_orders", ("orders",))
    return _rejects_of(spark, lake, "orders")


def reject_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three datasets and return the quarantined order items."""
    lake, _ = _load(spark, folder, "reject_order_items", LOAD_ORDER)
    return _rejects_of(spark, lake, "order_items")


def partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition value of each curated table after a first load."""
    lake, _ = _load(spark, folder, "partition_layout", LOAD_ORDER)
    parts = []
    for name in LOAD_ORDER:
        tdef = table_def(DATASETS[name])
        df = curated_table(spark, lake, name)
        dtype = df.schema[tdef.partition].dataType
        parts.append(
            df.groupBy(tdef.partition)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                tables.partition_value_text(F.col(tdef.partition), dtype).alias("partition_value"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tables_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each curated table after a load; fails when one is empty.

    Setting ``lakeloom.rowCheck.enabled`` to false reports without failing.
    """
    lake, _ = _load(spark, folder, "tables_non_empty", LOAD_ORDER)
    counts = health.row_counts({n: curated_table(spark, lake, n) for n in LOAD_ORDER})
    health.enforce_non_empty(counts, health.row_check_enabled(spark))
    return counts


def curated_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, orphan and count checks of the curated tables after a load.

    Each check is one distributed aggregate returning a single number.
    """
    lake, run = _load(spark, folder, "curated_integrity_audit", LOAD_ORDER)
    audit = {
        r["dataset"]: r
        for r in read_audit(spark, lake).filter(F.col("batch_id") == run.batch_id).collect()
    }
    rows = []
    for name in LOAD_ORDER:
        spec = DATASETS[name]
        df = curated_table(spark, lake, name)
        key = F.col(spec.key)
        stats = df.agg(
            F.count(F.lit(1)).alias("written"), F.count_if(key.isNull()).alias("null_keys")
        ).first()
        duplicate_keys = (
            df.filter(key.isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").count()
        )
        orphan_rows = 0
        if spec.parents:
            flagged = df
            conds = []
            for i, (fk, parent, _) in enumerate(spec.parents):
                pkeys = curated_table(spark, lake, parent).select(F.col(DATASETS[parent].key).alias(fk))
                flagged = flagged.join(pkeys.withColumn(f"_p{i}", F.lit(True)), fk, "left")
                conds.append(F.col(f"_p{i}").isNull())
            any_missing = conds[0]
            for c in conds[1:]:
                any_missing = any_missing | c
            orphan_rows = flagged.filter(any_missing).count()
        counts = audit[name]
        duplicate_rows = counts["read_rows"] - counts["rejected_rows"] - stats["written"]
        balanced = duplicate_rows >= 0
        rows.append((name, stats["null_keys"], duplicate_keys, orphan_rows, balanced))
    return spark.createDataFrame(
        rows, "dataset string, null_keys bigint, duplicate_keys bigint, orphan_rows bigint, balanced boolean"
    )


def replay_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same batch twice and confirm the curated tables do not change."""
    lake = _lake(spark, "replay_batch")
    raws = read_all_raw(spark, folder)
    load_all(spark, raws, lake, RunInfo())
    snapshots = {}
    for name in LOAD_ORDER:
        path = f"{lake.root}/snapshots/{name}"
        curated_table(spark, lake, name).drop("ingestion_timestamp").write.parquet(path)
        snapshots[name] = spark.read.parquet(path)
    load_all(spark, raws, lake, RunInfo())
    rows = []
    for name in LOAD_ORDER:
        first = snapshots[name]
        second = curated_table(spark, lake, name).drop("ingestion_timestamp").select(*first.columns)
        same = tables.same_rows(first, second)
        rows.append((name, first.count(), second.count(), same))
    return spark.createDataFrame(rows, "dataset string, rows_first bigint, rows_second bigint, same_content boolean")


def upsert_later_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earlier batch, then merge the later one; report keys and table sizes."""
    lake = _lake(spark, "upsert_later_batch")
    early, late = _batches(spark, folder)
    rows = []
    for number, raws in ((1, early), (2, late)):
        reports_by_name = load_all(spark, raws, lake, RunInfo())
        for name in LOAD_ORDER:
            r = reports_by_name[name]
            rows.append(
                (name, number, r.source_keys, r.matched_keys, r.source_keys - r.matched_keys, r.table_rows_after)
            )
    return spark.createDataFrame(
        rows,
        "dataset string, batch int, source_keys bigint, matched_keys bigint, "
        "inserted_keys bigint, table_rows_after bigint",
    )


def customer_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earlier batch and build the purchase history, then merge the later one into both."""
    lake = _lake(spark, "customer_product_history")
    for raws in _batches(spark, folder):
        run = RunInfo()
        load_all(spark, raws, lake, run)
        found = history.update_history(spark, lake, run.batch_id)
    return found


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three datasets and keep every version of each product, with the lines sold under it."""
    lake, run = _load(spark, folder, "product_history", LOAD_ORDER)
    found = versions.update_versions(spark, lake, read_raw(spark, folder, "products"), run.batch_id)
    return versions.lines_per_version(found, curated_table(spark, lake, "order_items"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders and follow the customers of each first-order month through later months."""
    return reports.customer_retention(load_orders(spark, folder))


def predict_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three datasets and predict what each customer's last order repeats."""
    lake = _lake(spark, "predict_reorders")
    load_all(spark, read_all_raw(spark, folder), lake, RunInfo())
    return reorders.predict_reorders(curated_table(spark, lake, "orders"), curated_table(spark, lake, "order_items"))


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three datasets, then take the faulty deliveries back out; return the changed keys."""
    lake, raws = _lake(spark, "withdraw_deliveries"), read_all_raw(spark, folder)
    load_all(spark, raws, lake, RunInfo(), keep_arrivals=True)
    written = F.col(FILE_MODIFIED_AT)
    faulty = (written >= instant(FAULTY_FROM)) & (written < instant(FAULTY_TO))
    return withdrawal.withdraw(spark, lake, raws, faulty, RunInfo())


def stream_daily_revenue_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw orders as a stream and return the daily revenue after each order file."""
    schema = read_raw(spark, folder, "orders").schema
    # A pattern, as the table may be one file or a folder of them.
    stream = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{folder}/raw_orders.parquet*")
    return revenue.revenue_by_arrival(spark, stream, new_lake_root(spark, "revenue_by_arrival"))


def recover_orphaned_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load both batches, then the quarantined order lines whose product or order came later."""
    lake = _lake(spark, "recover_orphaned_items")
    for raws in _batches(spark, folder):
        load_all(spark, raws, lake, RunInfo(), keep_arrivals=True)
    return recovery.recover_items(spark, lake, RunInfo())


def register_tables(spark: SparkSession, folder: str, published_root: str = PUBLISHED_ROOT) -> DataFrame:
    """Register the three curated tables and show the production database's entries.

    The tables are written and registered in the session catalog; the result
    lists every entry of the database afterwards, the replaced ones with the
    published location and the partitions readable through the registration.
    """
    lake, _ = _load(spark, folder, "register_tables", LOAD_ORDER)
    entries = read_catalog(spark, folder).filter(F.col("database_name") == PUBLISHED_DATABASE)
    ours = []
    for name in LOAD_ORDER:
        n = spark.sql(f"SHOW PARTITIONS {lake.qualified(name)}").count()
        ours.append((name, f"{published_root}/lakehouse-dwh/{name}", n))
    replaced = spark.createDataFrame(ours, "table_name string, location string, partitions bigint")
    kept = (
        entries.join(replaced.select("table_name"), "table_name", "left_anti")
        .select("table_name", "location", F.lit(None).cast("bigint").alias("partitions"))
        .distinct()
    )
    return kept.unionByName(replaced)
