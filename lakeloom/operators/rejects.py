"""Quarantine sink: rejected rows as compressed JSON lines, one folder per batch.

Each run writes its rejects into ``rejected/<table>/batch_id=<id>/`` with
overwrite, so a retried batch replaces its own rejects instead of adding a
second copy, and every run's rejects stay apart. JSON omits NULL fields, so
rejects are always read back with their declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def reject_ddl(columns: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    return f"{cols}, failed_rules array<string>, reject_reason string, rejected_at timestamp"


#: The default format drops microseconds, by which files are told apart.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "compression": "gzip"}


def write_rejects(rejects: DataFrame, folder: str, batch_id: str) -> bool:
    """Write one batch's rejects; returns False (and writes nothing) when there are none."""
    if rejects.isEmpty():
        return False
    rejects.write.mode("overwrite").options(**_OPTIONS).json(f"{folder}/batch_id={batch_id}")
    return True


def replace_batches(rows: DataFrame, folder: str, batch_ids: list[str]) -> None:
    """Put ``rows`` (with ``batch_id``) in the place of all rejects of ``batch_ids``.

    ``rows`` must not be read from ``folder``.
    """
    present = {row[0] for row in rows.select("batch_id").distinct().collect()}
    dynamic = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dynamic.options(**_OPTIONS).partitionBy("batch_id").json(folder)
    for batch_id in batch_ids:
        if batch_id not in present:
            rows.limit(0).drop("batch_id").write.mode("overwrite").json(f"{folder}/batch_id={batch_id}")


def read_rejects(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """All batches of one table's rejects, typed by the declared schema, which may name ``batch_id``."""
    schema = StructType.fromDDL(ddl)
    fields = [f.name for f in schema.fields]
    try:
        stored = schema if "batch_id" in fields else StructType.fromDDL(ddl + ", batch_id string")
        df = spark.read.schema(stored).json(folder)
    except Exception as err:  # an empty quarantine has no folder yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(c) for c in fields])
