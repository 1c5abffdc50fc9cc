"""Declared datasets of the shop lake: schema, required columns, rules, key.

A ``DatasetSpec`` holds everything the generic load needs to know about one
dataset. Typing turns a DataFrame of text cells (as read from CSV files or
workbooks) into the declared schema; the rules name the conditions that send a
typed row to quarantine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions import cells

# Columns that travel with every raw row: which file it came from and when
# that file was written. Together they identify one arrival of a file.
SOURCE_FILE = "source_file"
FILE_MODIFIED_AT = "file_modified_at"
ARRIVAL_COLUMNS = (SOURCE_FILE, FILE_MODIFIED_AT)


# Columns that hold another column's value as text: that column, and how its text is made.
TEXT_OF: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "order_timestamp": ("order_ts", cells.instant_text),
    "date": ("order_date", lambda day: day.cast("string")),
}


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: its typed columns, rules, key and partition column."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    rules: tuple[tuple[str, Callable[[], Column]], ...]
    key: str
    partition: str
    reject_reason: str
    typer: Callable[[DataFrame], DataFrame]
    parents: tuple[tuple[str, str, str], ...] = ()
    # Columns by which tables made from this one group its rows.
    groups: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


class MissingColumnsError(ValueError):
    """A dataset lacks required columns; the message names every one."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; case is kept."""
    return df.toDF(*[c.strip() for c in df.columns])


def missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    present = {c.strip() for c in df.columns}
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, dataset: str, required: tuple[str, ...]) -> None:
    """Raise naming every required column the DataFrame lacks. Starts no job."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{dataset} is missing required columns: {missing}")


def _carry(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in ARRIVAL_COLUMNS if c in df.columns]


def type_products(df: DataFrame) -> DataFrame:
    """Product CSV fields: integers are sign and digits only; empty text is NULL."""
    typed = cells.parse_cells(
        df,
        {
            "_product_id": (cells.STRICT_LONG, "product_id"),
            "_department_id": (cells.STRICT_LONG, "department_id"),
            "_department": (cells.TEXT, "department"),
            "_product_name": (cells.TEXT, "product_name"),
        },
    )
    return typed.select(*[F.col(f"_{c}").alias(c) for c in PRODUCTS.column_names], *_carry(df))


def _workbook(df: DataFrame, spec: "DatasetSpec", kinds: dict[str, str]) -> DataFrame:
    """Type workbook cells by kind, then derive order_ts and order_date.

    ``order_timestamp`` and ``date`` become their canonical text; missing
    optional columns are NULL.
    """
    source = df.withColumns({c: F.lit(None).cast("string") for c in kinds if c not in df.columns})
    plan = {f"_{c}": (kind, c) for c, kind in kinds.items()}
    plan["_order_ts"] = (cells.INSTANT, "order_timestamp")
    plan["_order_date"] = (cells.DAY, "date")
    typed = cells.parse_cells(source, plan)
    plain = [c for c in spec.column_names if c not in TEXT_OF]
    typed = typed.select(*[F.col(f"_{c}").alias(c) for c in plain], *_carry(df))
    return with_texts(typed).select(*spec.column_names, *_carry(df))


def with_texts(df: DataFrame) -> DataFrame:
    """Add the columns that hold another column's value as text."""
    return df.withColumns({c: text(F.col(source)) for c, (source, text) in TEXT_OF.items() if source in df.columns})


def type_orders(df: DataFrame) -> DataFrame:
    """Order workbook cells to the declared order schema, plus order_ts and order_date."""
    kinds = {
        "order_num": cells.LONG,
        "order_id": cells.LONG,
        "user_id": cells.LONG,
        "total_amount": cells.DOUBLE,
    }
    return _workbook(df, ORDERS, kinds)


def type_order_items(df: DataFrame) -> DataFrame:
    """Order-item workbook cells to the declared item schema, plus order_ts and order_date."""
    kinds = {
        "id": cells.LONG,
        "order_id": cells.LONG,
        "user_id": cells.LONG,
        "days_since_prior_order": cells.DOUBLE,
        "product_id": cells.LONG,
        "add_to_cart_order": cells.INT,
        "reordered": cells.INT,
    }
    return _workbook(df, ORDER_ITEMS, kinds)


def _null(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).isNull()


PRODUCTS = DatasetSpec(
    name="products",
    columns=(
        ("product_id", "bigint"),
        ("department_id", "bigint"),
        ("department", "string"),
        ("product_name", "string"),
    ),
    required=("product_id", "department_id", "department", "product_name"),
    rules=(("product_id_null", _null("product_id")),),
    key="product_id",
    partition="department",
    reject_reason="Null product_id",
    typer=type_products,
)

ORDERS = DatasetSpec(
    name="orders",
    columns=(
        ("order_num", "bigint"),
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("order_timestamp", "string"),
        ("total_amount", "double"),
        ("date", "string"),
        ("order_ts", "timestamp"),
        ("order_date", "date"),
    ),
    required=("order_id", "user_id", "order_timestamp", "total_amount", "date"),
    rules=(
        ("order_id_null", _null("order_id")),
        ("user_id_null", _null("user_id")),
        ("order_timestamp_invalid", _null("order_ts")),
        ("total_amount_invalid", lambda: F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
    ),
    key="order_id",
    partition="order_date",
    reject_reason="Invalid order_id/user_id/order_timestamp or negative total_amount",
    typer=type_orders,
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    columns=(
        ("id", "bigint"),
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("days_since_prior_order", "double"),
        ("product_id", "bigint"),
        ("add_to_cart_order", "int"),
        ("reordered", "int"),
        ("order_timestamp", "string"),
        ("date", "string"),
        ("order_ts", "timestamp"),
        ("order_date", "date"),
    ),
    required=("id", "order_id", "user_id", "product_id", "order_timestamp", "date"),
    rules=(
        ("id_null", _null("id")),
        ("order_id_null", _null("order_id")),
        ("user_id_null", _null("user_id")),
        ("product_id_null", _null("product_id")),
        ("order_timestamp_invalid", _null("order_ts")),
        # A NULL gap marks a first order and passes.
        ("days_since_prior_order_negative", lambda: F.col("days_since_prior_order") < 0),
    ),
    key="id",
    partition="order_date",
    reject_reason="Invalid keys or referential integrity failure",
    typer=type_order_items,
    # (foreign key column, parent dataset, rule name when the parent is missing),
    # checked in this order: a line missing both is attributed to the first.
    parents=(("product_id", "products", "missing_product"), ("order_id", "orders", "missing_order")),
    groups=("user_id", "product_id"),
)

DATASETS: dict[str, DatasetSpec] = {s.name: s for s in (PRODUCTS, ORDERS, ORDER_ITEMS)}

# Parents load before children.
LOAD_ORDER = ("products", "orders", "order_items")


def type_cells(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Trim headers, check required columns, and type the cells of one dataset.

    Raises ``MissingColumnsError`` before any job runs. Typing never drops a
    row and never raises: a cell that cannot be read becomes NULL.
    """
    df = trim_headers(df)
    require_columns(df, spec.name, spec.required)
    return spec.typer(df)


# Reference SQL (DuckDB) for typing and validating product rows, over the raw
# products table registered as a view under its name.
READ_PRODUCTS_CSV_SQL = """
SELECT CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN try_cast(product_id AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(department_id, '[+-]?[0-9]+') THEN try_cast(department_id AS BIGINT) END
           AS department_id,
       nullif(department, '') AS department,
       nullif(product_name, '') AS product_name,
       source_file,
       file_modified_at
FROM raw_products
"""

VALIDATE_PRODUCTS_SQL = f"""
SELECT product_id, department_id, department, product_name, source_file,
       CASE WHEN product_id IS NULL THEN ['product_id_null'] ELSE []::VARCHAR[] END AS failed_rules,
       product_id IS NOT NULL AS is_valid
FROM ({READ_PRODUCTS_CSV_SQL})
"""
