"""Reports over a load, declared as DataFrames without writing anything.

These compute the same results the physical load produces, straight from the
raw cells: the curated state is the survivor set of ``prepare_batch``, and a
later batch merges into it by key. Queries that only need an answer about a
load (revenue, rejects, orphans, partitions a merge touches) run this plan
and let Catalyst prune what they do not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators import integrity, ranking
from lakeloom.operators.datasets import (
    DATASETS,
    FILE_MODIFIED_AT,
    LOAD_ORDER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    TEXT_OF,
)
from lakeloom.operators.validation import FAILED_RULES, IS_VALID
from lakeloom.plans.loading import PreparedBatch, prepare_batch


def prepare_all(
    raws: dict[str, DataFrame],
    parent_keys: dict[str, DataFrame] | None = None,
    materialize: bool = False,
) -> dict[str, PreparedBatch]:
    """Declare the loads of all three datasets, parents first.

    Items are checked against the parents' survivors of this batch, merged
    with any ``parent_keys`` already loaded before it.
    """
    products = prepare_batch(raws["products"], PRODUCTS, materialize=materialize)
    orders = prepare_batch(raws["orders"], ORDERS, materialize=materialize)
    keys = {
        "products": integrity.distinct_keys(products.accepted, "product_id"),
        "orders": integrity.distinct_keys(orders.accepted, "order_id"),
    }
    if parent_keys:
        keys = {k: v.unionByName(parent_keys[k]).distinct() for k, v in keys.items()}
    items = prepare_batch(raws["order_items"], ORDER_ITEMS, keys, materialize=materialize)
    return {"products": products, "orders": orders, "order_items": items}


def exact_sum(amount: str) -> Column:
    """Sum of a double column as decimals, so that it does not depend on row order.

    A group with amounts beyond the decimal range is summed as doubles.
    """
    value = F.col(amount).try_cast("decimal(38,10)")
    outside = F.count_if(value.isNull() & F.col(amount).isNotNull())
    return F.when(outside == 0, F.try_sum(value).cast("double")).otherwise(F.sum(amount))


def daily_revenue(curated_orders: DataFrame) -> DataFrame:
    """Revenue and order count per order date, NULL dates last.

    Amounts are summed as decimals so the total does not depend on the order
    in which partitions are combined.
    """
    return (
        curated_orders.groupBy("order_date")
        .agg(
            exact_sum("total_amount").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy(F.asc_nulls_last("order_date"))
    )


def customer_retention(curated_orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much.

    Months are those of ``order_ts`` in UTC. Orders are summed by customer and month first, so
    a customer with a large share of them is one row a month from there on.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("order_ts") / 86_400).cast("int"))
    monthly = curated_orders.groupBy("user_id", F.trunc(day, "month").alias("month")).agg(
        exact_sum("total_amount").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"), exact_sum("revenue").alias("revenue"))
    )
    # Every customer of a cohort ordered in its first month.
    whole = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_later", "customers", (F.col("customers") / whole).alias("retention"), "revenue")


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance.

    ``items`` are curated order lines. A pair comes once, the smaller product first,
    with ``orders_together`` and ``lift``: the number of shared orders over the number
    expected if products were chosen independently. Repeated lines of a product in an
    order count once; lines without an order or product count nowhere.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct()
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(second, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(side)), f"product_{side}")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * total / (F.col("a") * F.col("b"))
    return pairs.select("product_a", "product_b", "orders_together", lift.alias("lift"))


def orphan_items(items: PreparedBatch) -> DataFrame:
    """Distinct valid item rows whose product, or failing that order, is missing."""
    rule = F.col(FAILED_RULES)[0]
    missing = F.when(rule == "missing_product", F.lit("product")).otherwise(F.lit("order"))
    return items.orphans.select("id", "order_id", "product_id", missing.alias("missing"))


def reject_rows_with_dataset(prepared: dict[str, PreparedBatch]) -> DataFrame:
    """Every dataset's reject rows, reduced to ``(dataset, failed_rules)``."""
    parts = []
    for name in LOAD_ORDER:
        p = prepared[name]
        invalid = p.invalid().select(F.col(FAILED_RULES))
        rows = invalid.unionByName(p.orphans.select(FAILED_RULES)) if p.spec.parents else invalid
        parts.append(rows.select(F.lit(name).alias("dataset"), FAILED_RULES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_summary(prepared: dict[str, PreparedBatch], raws: dict[str, DataFrame]) -> DataFrame:
    """Rejects per dataset and rule, with their share of the dataset's raw rows."""
    counts = (
        reject_rows_with_dataset(prepared)
        .select("dataset", F.explode(FAILED_RULES).alias("rule"))
        .groupBy("dataset", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    totals = None
    for name in LOAD_ORDER:
        t = raws[name].agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(name).alias("dataset"), "raw_rows")
        totals = t if totals is None else totals.unionByName(t)
    return counts.join(F.broadcast(totals), "dataset").select(
        "dataset", "rule", "rows", (F.col("rows") / F.col("raw_rows")).alias("share")
    )


def conflicting_duplicates(prepared: dict[str, PreparedBatch]) -> DataFrame:
    """Keys with two or more different valid rows within one file arrival."""
    parts = []
    for name in LOAD_ORDER:
        p = prepared[name]
        spec = p.spec
        # Texts that follow from other columns cannot tell rows apart.
        columns = [c for c in spec.column_names if c not in TEXT_OF]
        valid = p.tagged.filter(F.col(IS_VALID)).select(*columns, SOURCE_FILE, FILE_MODIFIED_AT)
        variants = (
            valid.distinct()
            .groupBy(spec.key, SOURCE_FILE, FILE_MODIFIED_AT)
            .agg(F.count(F.lit(1)).cast("int").alias("variants"))
            .filter(F.col("variants") >= 2)
        )
        parts.append(
            variants.select(
                F.lit(name).alias("dataset"),
                F.col(spec.key).alias("key_value"),
                SOURCE_FILE,
                FILE_MODIFIED_AT,
                "variants",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ARRIVAL = [SOURCE_FILE, FILE_MODIFIED_AT]


def load_metrics(prepared: dict[str, PreparedBatch]) -> DataFrame:
    """Per dataset and file arrival: rows read, rejected and keys kept.

    All counts of a dataset come from one pass over its rows.
    """
    parts = []
    for name in LOAD_ORDER:
        p, spec = prepared[name], prepared[name].spec
        rows, valid = p.tagged, F.col(IS_VALID)
        kept, orphans = valid, F.lit(0)
        if spec.parents:
            rows = integrity.flag_missing_parents(rows, [(fk, p.parent_keys[parent], rule) for fk, parent, rule in spec.parents])
            lost = F.col(integrity.MISSING_RULE).isNotNull()
            kept = valid & ~lost
            # Equal orphans of a file are quarantined once.
            orphans = F.count_distinct(F.when(valid & lost, F.struct(*spec.column_names)))
        counts = rows.groupBy(*ARRIVAL).agg(
            F.count(F.lit(1)).alias("read_rows"),
            (F.count_if(~valid) + orphans).cast("bigint").alias("rejected_rows"),
            F.count_distinct(F.when(kept, F.col(spec.key))).alias("kept_keys"),
        )
        parts.append(counts.select(F.lit(name).alias("dataset"), *ARRIVAL, "read_rows", "rejected_rows", "kept_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrivals(raws: dict[str, DataFrame]) -> DataFrame:
    """File arrivals of all datasets in processing order, with their row counts.

    An arrival is a distinct ``(source_file, file_modified_at)`` of one raw
    table; a resent file is a second arrival.
    """
    parts = []
    for i, name in enumerate(LOAD_ORDER):
        counted = raws[name].groupBy(*ARRIVAL).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("dataset"), F.lit(i).alias("_dataset_order"), *ARRIVAL, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = [F.col(FILE_MODIFIED_AT), F.col("_dataset_order"), F.col(SOURCE_FILE)]
    ranked = ranking.global_position(out, order, "arrival_rank")
    return ranked.select("dataset", *ARRIVAL, "rows", "arrival_rank").orderBy("arrival_rank")


def required_columns_report(raws: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """For each dataset and required column, whether the raw table has it.

    Header names are trimmed; case matters. Reads only the schemas.
    """
    rows = []
    for name in LOAD_ORDER:
        present = {c.strip() for c in raws[name].columns}
        rows.extend((name, c, c in present) for c in DATASETS[name].required)
    return rows


# ---------------------------------------------------------------- later batches


def merged_state(before: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The table after merging ``source`` (one row per key) into ``before``."""
    return before.join(source.select(key), on=key, how="left_anti").unionByName(source.select(*before.columns))


def touched_partitions(before: DataFrame, source: DataFrame, key: str, part: str) -> DataFrame:
    """Partition values a merge writes into or replaces a row in, NULL included."""
    replaced = before.select(key, part).join(source.select(key), on=key, how="left_semi").select(part)
    return source.select(part).union(replaced).distinct()


def _null_safe_join(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    r = right.withColumnRenamed(col, "_r_" + col)
    return left.join(r, left[col].eqNullSafe(r["_r_" + col]), "left").drop("_r_" + col)


def partition_counts(before: DataFrame, after: DataFrame, touched: DataFrame, part: str, amount: str | None = None) -> DataFrame:
    """Rows (and optionally a summed value) per touched partition, before and after."""
    aggs_b = [F.count(F.lit(1)).alias("rows_before")]
    aggs_a = [F.count(F.lit(1)).alias("rows_after")]
    if amount is not None:
        aggs_b.append(exact_sum(amount).alias("value_before"))
        aggs_a.append(exact_sum(amount).alias("value_after"))
    b = before.groupBy(part).agg(*aggs_b)
    a = after.groupBy(part).agg(*aggs_a)
    out = _null_safe_join(_null_safe_join(touched, b, part), a, part)
    return out.fillna(0, subset=["rows_before", "rows_after"])


def partition_moves(before: DataFrame, after: DataFrame, key: str, part: str) -> DataFrame:
    """Keys whose partition value changed, NULL compared as a value."""
    b = before.select(key, F.col(part).alias(f"old_{part}"))
    a = after.select(key, F.col(part).alias(f"new_{part}"))
    return b.join(a, key).filter(~F.col(f"old_{part}").eqNullSafe(F.col(f"new_{part}")))


def changed_rows(before: DataFrame, source: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Matched keys whose row differs in any compared column (NULL-safe)."""
    b = before.select(key, *[F.col(c).alias(f"old_{c}") for c in compare])
    s = source.select(key, *[F.col(c).alias(f"new_{c}") for c in compare])
    same = None
    for c in compare:
        eq = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = eq if same is None else same & eq
    return b.join(s, key).filter(~same)


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
ARRIVAL_BATCHES_SQL = """
WITH arrivals AS (
    SELECT 'products' AS dataset, 0 AS dataset_order, source_file, file_modified_at, count(*) AS rows
    FROM raw_products GROUP BY source_file, file_modified_at
    UNION ALL
    SELECT 'orders', 1, source_file, file_modified_at, count(*) FROM raw_orders GROUP BY source_file, file_modified_at
    UNION ALL
    SELECT 'order_items', 2, source_file, file_modified_at, count(*) FROM raw_order_items
    GROUP BY source_file, file_modified_at)
SELECT dataset, source_file, file_modified_at, rows,
       row_number() OVER (ORDER BY file_modified_at, dataset_order, source_file) AS arrival_rank
FROM arrivals
"""
