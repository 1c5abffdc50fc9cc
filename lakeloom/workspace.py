"""Where a run writes, and the run's fixed clock and batch id.

Curated tables, quarantined rejects, staging folders and streaming checkpoints
live under one lake root. Jobs that are not given a root take a fresh folder
under the shared directory the cluster names in ``spark.checkpoint.dir``, so
every executor can reach it; a machine-local temporary folder is never used.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory, as set in the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder, or pass a lake root"
        )
    return root.rstrip("/")


def new_lake_root(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of one job."""
    return f"{shared_dir(spark)}/lakeloom/{label}-{uuid.uuid4().hex[:12]}"


def utc_datetime(text: str) -> dt.datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as an aware UTC datetime."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def instant(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of the session zone."""
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class LakeLayout:
    """Folder layout of the lake: curated tables, rejects, staging and audit.

    Without a name, the catalog database is named after the root, so that lakes
    at different places never share a table.
    """

    root: str
    database: str = ""

    def __post_init__(self) -> None:
        if not self.database:
            digest = hashlib.sha256(self.root.encode()).hexdigest()[:12]
            object.__setattr__(self, "database", f"shop_lake_{digest}")

    def table_path(self, table: str) -> str:
        return f"{self.root}/lakehouse-dwh/{table}"

    def rejects_path(self, table: str) -> str:
        return f"{self.root}/rejected/{table}"

    def staging_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/staging/{table}/{batch_id}"

    def applied_path(self, table: str) -> str:
        return f"{self.root}/applied/{table}"

    def audit_path(self) -> str:
        return f"{self.root}/audit/load_audit"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


@dataclass(frozen=True)
class RunInfo:
    """One run: its clock (a single value for every stamp) and batch id."""

    run_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(UTC).replace(microsecond=0))
    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def stamp(self) -> Column:
        return instant(self.run_at)
