"""Raw inputs as delivered: cell text per row, with the file each row came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = {
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
}


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Raw rows of one dataset from ``<folder>/raw_<dataset>.parquet``."""
    return spark.read.parquet(f"{folder}/{RAW_TABLES[dataset]}.parquet")


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """A bucket listing ``(object_key, size_bytes, modified_at)``."""
    return spark.read.parquet(f"{folder}/bucket_objects.parquet")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries ``(database_name, table_name, table_type, location, ...)``."""
    return spark.read.parquet(f"{folder}/catalog_entries.parquet")
