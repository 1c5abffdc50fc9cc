"""Which file each key's curated row came from, kept beside the table.

A load notes the arrivals of its own keys in a small table of its own. After ``NOTES`` loads
the notes are folded into a state with one row per key, bucketed by key, so the next loads
read the buckets of their own keys and a few notes, however many files came before them.

A fold writes a new generation, which counts once it is marked as complete; a load that
breaks off at any point leaves the last one as it was.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.operators import tables
from lakeloom.operators.datasets import ARRIVAL_COLUMNS, FILE_MODIFIED_AT, SOURCE_FILE, DatasetSpec
from lakeloom.workspace import LakeLayout

#: Parts of the state. A load of few keys reads few of them.
BUCKETS = 256
#: Loads whose notes are read one by one before they are folded.
NOTES = 16


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _children(path: str) -> list[str]:
    store, name = tables.file_system(path)
    return [entry.base_name for entry in store.get_file_info(pafs.FileSelector(name, allow_not_found=True))]


def _generation(lake: LakeLayout, dataset: str, later: int = 0) -> str:
    root = lake.applied_path(dataset)
    numbers = sorted((int(name) for name in _children(root) if name.isdecimal()), reverse=True)
    current = next((n for n in numbers if tables.path_exists(f"{root}/{n}/_complete")), 0)
    return f"{root}/{current + later}"


def _schema(spec: DatasetSpec) -> StructType:
    key = StructType([field for field in StructType.fromDDL(spec.ddl) if field.name == spec.key])
    return key.add(FILE_MODIFIED_AT, "timestamp").add(SOURCE_FILE, "string")


def known_arrivals(spark: SparkSession, lake: LakeLayout, spec: DatasetSpec, of: DataFrame | None = None) -> DataFrame:
    """The latest arrival noted for each key: the key and the arrival columns.

    With ``of``, keys that it does not hold may be missing: only the buckets of its keys are read.
    """
    folder, schema = _generation(lake, spec.name), _schema(spec)
    state = spark.createDataFrame([], schema)
    if tables.path_exists(f"{folder}/state/_SUCCESS"):
        state = spark.read.schema(StructType([*schema]).add("bucket", "integer")).parquet(f"{folder}/state")
        if of is not None:
            touched = [row[0] for row in of.select(_bucket(spec.key)).distinct().collect()]  # at most BUCKETS
            state = state.where(F.col("bucket").isin(touched))
        state = state.drop("bucket")
    if notes := _children(f"{folder}/notes"):
        state = state.union(spark.read.schema(schema).parquet(*[f"{folder}/notes/{name}" for name in notes]))
    newest = F.max(F.struct(FILE_MODIFIED_AT, SOURCE_FILE)).alias("_newest")
    return state.groupBy(spec.key).agg(newest).select(spec.key, "_newest.*")


def replace_arrivals(lake: LakeLayout, spec: DatasetSpec, arrivals: DataFrame) -> None:
    """Make ``arrivals``, one row per key, the whole state."""
    folder = _generation(lake, spec.name, later=1)
    rows = arrivals.select(spec.key, FILE_MODIFIED_AT, SOURCE_FILE, _bucket(spec.key)).hint("rebalance", "bucket")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/state")
    tables.note(folder, "_complete")


def note_arrivals(spark: SparkSession, lake: LakeLayout, spec: DatasetSpec, rows: DataFrame, batch_id: str) -> DataFrame:
    """Note the arrivals of a load's keys under its batch id, and return them as stored."""
    if len(_children(f"{_generation(lake, spec.name)}/notes")) >= NOTES:
        replace_arrivals(lake, spec, known_arrivals(spark, lake, spec))
    path = f"{_generation(lake, spec.name)}/notes/{batch_id}"
    rows.select(spec.key, *ARRIVAL_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(_schema(spec)).parquet(path)


def others_noted(lake: LakeLayout, spec: DatasetSpec, batch_id: str) -> bool:
    """Whether arrivals of other loads than this one are known."""
    folder = _generation(lake, spec.name)
    return tables.path_exists(f"{folder}/state/_SUCCESS") or any(name != batch_id for name in _children(f"{folder}/notes"))
