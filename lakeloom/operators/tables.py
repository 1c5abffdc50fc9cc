"""Partitioned Parquet tables: first write, registration and key upsert.

The curated tables are external Parquet tables, partitioned by one column and
registered in the session catalog. An upsert replaces matched keys, inserts new
ones and keeps the rest, rewriting only the partitions it touches:

* touched partitions are those the source writes into plus those where the
  matched keys live now, found with a scan of few columns of the table;
* what the replaced rows held in the columns that other tables group by is kept
  with the merge, so that those tables can follow (``changed_groups``);
* the new content of the touched partitions is staged in a folder of this
  run, which cuts the lineage between reading and overwriting the table;
* the staged partitions replace the table's with a dynamic partition
  overwrite; partitions the merge empties are cleared with a static
  ``INSERT OVERWRITE`` of no rows and dropped from the catalog.

The partition values that are collected are bounded by the number of
partitions of the table, never by its rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


@dataclass(frozen=True)
class TableDef:
    """A curated table: name, full schema DDL (partition column included), key, partition.

    The key is one column or several. ``groups`` are columns by which other tables group
    the rows of this one. ``made`` are columns that always follow from others, with how.
    """

    name: str
    ddl: str
    key: str | tuple[str, ...]
    partition: str
    groups: tuple[str, ...] = ()
    made: dict[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema().fields]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.partition]


@dataclass(frozen=True)
class MergeReport:
    """What an upsert did: keys written and matched, partitions touched and emptied."""

    source_keys: int
    matched_keys: int
    touched: tuple
    emptied: tuple
    table_rows_after: int


def table_exists(spark: SparkSession, qualified: str, path: str) -> bool:
    """Whether the table is registered at ``path``; one at another place is not ours."""
    if not spark.catalog.tableExists(qualified.replace("`", "")):
        return False
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").select("data_type").collect()
    return any(_plain_path(row[0]) == _plain_path(path) for row in rows)


def _plain_path(location: str) -> str:
    """A location without the ways in which one local path can be written."""
    return re.sub(r"^file:/*", "/", location).rstrip("/")


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(_plain_path(path) if path.startswith("file:") else path)


def path_exists(path: str) -> bool:
    store, name = file_system(path)
    return store.get_file_info(name).type != pafs.FileType.NotFound


def open_staging(staging: str) -> tuple[str, bool]:
    """Folder for a merge's new partitions, and whether an earlier attempt completed it.

    An attempt that wrote all its partitions but stopped while they replaced the
    table's is taken up again: the table may have lost rows that only it holds.
    """
    attempt = 0
    while path_exists(folder := f"{staging}/{attempt}"):
        if path_exists(f"{folder}/rows/_SUCCESS") and not path_exists(f"{folder}/applied"):
            return folder, True
        attempt += 1
    return folder, False


def note(folder: str, event: str) -> None:
    """Leave an empty file that says how far the work in ``folder`` has come."""
    store, name = file_system(folder)
    store.create_dir(name, recursive=True)
    with store.open_output_stream(f"{name}/{event}") as file:
        file.write(b"")


def finished_step(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows that an earlier attempt of this step has stored, or else ``make()``, stored."""
    attempt = 0
    while path_exists(path := f"{folder}/{attempt}"):
        if path_exists(f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
        attempt += 1
    make().write.parquet(path)
    return spark.read.parquet(path)


def sql_literal(value: object) -> str:
    """A Spark SQL literal for a partition value (NULL, DATE or string)."""
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def in_values(c: Column, values: list) -> Column:
    """NULL-safe membership of a column in a small list of partition values."""
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def register_table(spark: SparkSession, qualified: str, table: TableDef, path: str) -> None:
    """Create the database if needed and (re)register the table at its location.

    Partitions are recovered from the folder layout; without this the table
    would read as empty.
    """
    database = qualified.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(
        f"CREATE TABLE {qualified} ({table.ddl}) USING parquet "
        f"PARTITIONED BY (`{table.partition}`) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(qualified.replace("`", ""))


def read_table(spark: SparkSession, table: TableDef, path: str) -> DataFrame:
    """Read a curated table by location with its declared schema.

    The declared schema types the partition column, so a department such as
    ``'123'`` is never inferred as a number.
    """
    return spark.read.schema(table.schema()).parquet(path).select(*table.columns)


def _spread(df: DataFrame, table: TableDef) -> DataFrame:
    """Rows dealt out for writing.

    ``rebalance`` groups each partition value into few files, and adaptive
    execution splits a partition value that holds a large share of rows over
    several tasks instead of one. Columns that follow from others are not sent along.
    """
    sent = df.select(*[c for c in table.columns if c not in table.made]).hint("rebalance", table.partition)
    return sent.withColumns({c: make() for c, make in table.made.items()}).select(*table.columns)


def write_partitioned(df: DataFrame, table: TableDef, path: str, mode: str = "errorifexists") -> None:
    """Write rows partitioned by the table's column."""
    _spread(df, table).write.mode(mode).partitionBy(table.partition).parquet(path)


def create_table(
    spark: SparkSession, df: DataFrame, table: TableDef, path: str, qualified: str, staging: str
) -> None:
    """First load: write the table and register it.

    A table that an attempt with the same ``staging`` left half-written is repaired: its
    partitions are written anew. Any other files at ``path`` are an error.
    """
    if path_exists(f"{staging}/creating"):
        rows = _spread(df, table).write.mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").partitionBy(table.partition).parquet(path)
    else:
        if not path_exists(path):
            note(staging, "creating")
        write_partitioned(df, table, path)
    register_table(spark, qualified, table, path)


def _clear_partition(spark: SparkSession, qualified: str, table: TableDef, value: object) -> None:
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in table.schema().fields
        if f.name != table.partition
    )
    spec = f"`{table.partition}` = {sql_literal(value)}"
    spark.sql(f"INSERT OVERWRITE TABLE {qualified} PARTITION ({spec}) SELECT {nulls} WHERE false")
    spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS PARTITION ({spec})")


def upsert(
    spark: SparkSession,
    source: DataFrame,
    table: TableDef,
    path: str,
    qualified: str,
    staging: str,
    removed: DataFrame | None = None,
) -> MergeReport:
    """Merge ``source`` (one row per key) into the registered table by key.

    Rows with a key in ``removed`` leave the table, unless ``source`` has the key too.
    The new content of touched partitions is complete in ``staging`` before any of
    the table is replaced, so a merge that stops midway is finished by its retry.
    """
    keys, part = table.keys, table.partition
    folder, resumed = open_staging(staging)
    if resumed:
        _replace_partitions(spark, table, path, qualified, folder)
        folder, _ = open_staging(staging)
    target = spark.table(qualified)
    # Written once: the key checks, the merge and the counts below all read it.
    source.select(*table.columns).write.parquet(f"{folder}/source")
    source = spark.read.schema(table.schema()).parquet(f"{folder}/source")
    src_keys = source.select(*keys)
    if removed is not None:
        src_keys = src_keys.union(removed.select(*keys)).distinct()

    noted = list(dict.fromkeys([*keys, part, *table.groups]))
    target.select(*noted).join(src_keys, on=keys, how="left_semi").write.parquet(f"{folder}/replaced")
    matched = spark.read.parquet(f"{folder}/replaced")
    touched_df = source.select(part).union(matched.select(part)).distinct()
    touched = [r[0] for r in touched_df.collect()]
    matched_keys = matched.count()

    rows, beside = source, target.filter(in_values(F.col(part), touched))
    if matched_keys < beside.count():  # else nothing of these partitions stays
        rows = beside.join(matched.select(*keys), on=keys, how="left_anti").unionByName(source)
    touched_df.write.parquet(f"{folder}/touched")
    write_partitioned(rows, table, f"{folder}/rows")
    emptied = _replace_partitions(spark, table, path, qualified, folder)
    return MergeReport(
        source_keys=source.count(),
        matched_keys=matched_keys,
        touched=tuple(touched),
        emptied=tuple(emptied),
        table_rows_after=spark.table(qualified).count(),
    )


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether both hold the same rows, each as often."""
    columns = one.columns
    both = one.withColumn("_n", F.lit(1)).unionByName(other.select(*columns).withColumn("_n", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0").isEmpty()


def changed_groups(spark: SparkSession, table: TableDef, staging: str) -> DataFrame | None:
    """The ``groups`` that rows left or joined in the merges of ``staging``; None without merges."""
    attempt, parts = 0, []
    while path_exists(folder := f"{staging}/{attempt}"):
        if path_exists(f"{folder}/applied"):
            parts += [f"{folder}/source", f"{folder}/replaced"]
        attempt += 1
    if not parts:
        return None
    fields = [f for f in table.schema().fields if f.name in table.groups]
    return spark.read.schema(StructType(fields)).parquet(*parts).select(*table.groups).distinct()


def _replace_partitions(spark: SparkSession, table: TableDef, path: str, qualified: str, folder: str) -> list:
    """Put staged partitions in the place of the table's; return those left empty."""
    part = table.partition
    touched = [r[0] for r in spark.read.parquet(f"{folder}/touched").collect()]
    staged = read_table(spark, table, f"{folder}/rows")
    present = [r[0] for r in staged.select(part).distinct().collect()]
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )
    emptied = [v for v in touched if v not in present]
    for value in emptied:
        _clear_partition(spark, qualified, table, value)
    register_table(spark, qualified, table, path)
    note(folder, "applied")
    return emptied


def partition_value_text(c: Column, data_type: object) -> Column:
    """Partition value as text: dates as yyyy-MM-dd, strings as stored."""
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
