"""The generic load: type, validate, check parents, quarantine, deduplicate, upsert.

``prepare_batch`` declares the whole load as lazy DataFrames, so queries that
only need a part of it (the rejects, the survivors, the per-file counts) run
just that part. ``load_dataset`` runs it against a lake: it writes the
rejects, creates or merges the curated table, registers it and appends the
counts to the load audit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import integrity, rejects, survivors, tables
from lakeloom.operators.datasets import (
    ARRIVAL_COLUMNS,
    DATASETS,
    TEXT_OF,
    DatasetSpec,
    type_cells,
    with_texts,
)
from lakeloom.operators.validation import FAILED_RULES, IS_VALID, tag_rules
from lakeloom.plans import arrival_state
from lakeloom.workspace import LakeLayout, RunInfo

log = logging.getLogger(__name__)

INGESTION_TIMESTAMP = "ingestion_timestamp"


def table_def(spec: DatasetSpec) -> tables.TableDef:
    """The curated table of a dataset: typed columns plus the ingestion stamp."""
    return tables.TableDef(
        name=spec.name,
        ddl=f"{spec.ddl}, `{INGESTION_TIMESTAMP}` timestamp",
        key=spec.key,
        partition=spec.partition,
        groups=spec.groups,
        made={c: partial(text, F.col(source)) for c, (source, text) in TEXT_OF.items() if c in spec.column_names},
    )


@dataclass
class PreparedBatch:
    """Lazy parts of one batch of one dataset."""

    spec: DatasetSpec
    tagged: DataFrame  # every typed row with arrival columns, failed_rules, is_valid
    orphans: DataFrame  # distinct valid rows with a missing parent, failed_rules set
    accepted: DataFrame  # valid rows whose parents exist, repeats kept
    survivors: DataFrame  # one row per key: the latest arrival's row
    parent_keys: dict[str, DataFrame] | None = None  # parent key sets checked against
    held: DataFrame | None = None  # what keeps the parts above from being computed again
    spread: survivors.Spread | None = None  # how held rows are dealt out by key

    def latest(self, columns: list[str]) -> DataFrame:
        """These columns of each key's last accepted row."""
        return survivors.latest_per_key(self.accepted, self.spec.key, columns, self.spread)

    def invalid(self) -> DataFrame:
        return self.tagged.filter(~F.col(IS_VALID))

    def rejects(self, run: RunInfo) -> DataFrame:
        """Rows to quarantine: every invalid row, then every distinct orphan."""
        cols = [*self.spec.column_names, *ARRIVAL_COLUMNS]
        invalid = self.invalid().select(*cols, FAILED_RULES)
        rows = invalid.unionByName(self.orphans.select(*cols, FAILED_RULES))
        return rows.withColumns(
            {"reject_reason": F.lit(self.spec.reject_reason), "rejected_at": run.stamp}
        )

    def curated(self, run: RunInfo) -> DataFrame:
        return self.survivors.withColumn(INGESTION_TIMESTAMP, run.stamp)


def prepare_batch(
    raw: DataFrame,
    spec: DatasetSpec,
    parent_keys: dict[str, DataFrame] | None = None,
    orphans_per_arrival: bool = False,
    materialize: bool = False,
    hold: bool = False,
) -> PreparedBatch:
    """Declare the load of one batch of raw cells.

    With ``materialize`` the typed and tagged rows are checkpointed once to
    the shared checkpoint directory, so reports that use them in several
    branches type every cell once and a lost executor does not retype them. With
    ``hold`` they are cached instead.

    ``parent_keys`` maps a parent dataset name to the key set of its curated
    table, as it stands after the parents were loaded. Identical orphaned rows
    are quarantined once per batch, or once per file arrival when
    ``orphans_per_arrival`` is set (a batch of several arrivals then rejects
    exactly what the arrivals would one by one). Raises
    ``MissingColumnsError`` before any job when a required column is absent.
    """
    typed = type_cells(raw, spec)
    tagged = tag_rules(typed, spec)
    held = None
    if materialize or hold:
        # Texts of instants and days are made again where they are used.
        kept = tagged.drop(*TEXT_OF)
        kept = kept.checkpoint(eager=True) if materialize else kept.persist(StorageLevel.MEMORY_AND_DISK)
        held = kept if hold else None
        tagged = with_texts(kept).select(*tagged.columns)
    cols = spec.column_names
    if spec.parents:
        keys = parent_keys or {}
        checks = [(fk, keys[parent], rule) for fk, parent, rule in spec.parents]
        flagged = integrity.flag_missing_parents(tagged.filter(F.col(IS_VALID)), checks)
        miss = F.col(integrity.MISSING_RULE)
        per = list(ARRIVAL_COLUMNS) if orphans_per_arrival else []
        # Equal orphans of several files count once, as rows of the last of them.
        last = F.max(F.struct(*[F.col(c).alias(f"_{c}") for c in reversed(ARRIVAL_COLUMNS)])).alias("_last")
        orphans = (
            flagged.filter(miss.isNotNull())
            .groupBy(*cols, *per, miss.alias("_rule"))
            .agg(last)
            .select(*cols, F.array("_rule").alias(FAILED_RULES), *[F.col(f"_last._{c}").alias(c) for c in ARRIVAL_COLUMNS])
        )
        accepted = flagged.filter(miss.isNull()).drop(integrity.MISSING_RULE, FAILED_RULES, IS_VALID)
    else:
        accepted = tagged.filter(F.col(IS_VALID)).drop(FAILED_RULES, IS_VALID)
        orphans = accepted.limit(0).select(*cols, F.array().cast("array<string>").alias(FAILED_RULES), *ARRIVAL_COLUMNS)

    spread = survivors.spread_of(held, spec.key) if hold else None
    best = survivors.latest_per_key(accepted, spec.key, cols, spread)
    return PreparedBatch(
        spec=spec,
        tagged=tagged,
        orphans=orphans,
        accepted=accepted,
        survivors=best,
        parent_keys=parent_keys,
        held=held,
        spread=spread,
    )


@dataclass(frozen=True)
class LoadReport:
    dataset: str
    read_rows: int
    rejected_rows: int
    written_rows: int
    source_keys: int
    matched_keys: int
    table_rows_after: int
    touched: tuple = ()
    emptied: tuple = ()
    files: int | None = None

    @property
    def duplicate_rows(self) -> int:
        return self.read_rows - self.rejected_rows - self.written_rows


def parent_key_sets(spark: SparkSession, lake: LakeLayout, spec: DatasetSpec) -> dict[str, DataFrame]:
    """Key sets of the curated parents of a dataset, read from the lake."""
    out = {}
    for _, parent, _ in spec.parents:
        pdef = table_def(DATASETS[parent])
        out[parent] = integrity.distinct_keys(spark.table(lake.qualified(parent)), pdef.key)
    return out


def load_dataset(
    spark: SparkSession,
    raw: DataFrame,
    spec: DatasetSpec,
    lake: LakeLayout,
    run: RunInfo,
    orphans_per_arrival: bool = False,
    keep_arrivals: bool = False,
    files: int | None = None,
) -> LoadReport:
    """Load one batch of raw cells of a dataset into its curated table.

    Parents must already be loaded: children are checked against the whole
    curated parent tables. The table commits on its own; a later failure does
    not undo it. With ``keep_arrivals`` the arrival of each key's row is kept beside the
    table, and a row from an earlier file never replaces one from a later file.

    A load that has ended is in the load audit under its batch id and is not repeated;
    one that broke off is, and leaves the tables as if it had not. ``files`` is noted there.
    """
    tdef, path, qualified = table_def(spec), lake.table_path(spec.name), lake.qualified(spec.name)
    loaded_before = tables.path_exists(f"{lake.audit_path()}/{spec.name}")
    if loaded_before and not tables.table_exists(spark, qualified, path):
        tables.register_table(spark, qualified, tdef, path)  # a new session's catalog may be empty
    if finished := finished_load(spark, lake, spec.name, run.batch_id):
        return finished
    parents = parent_key_sets(spark, lake, spec) if spec.parents else None
    prepared = prepare_batch(raw, spec, parents, orphans_per_arrival, hold=True)
    try:
        counts = prepared.tagged.agg(
            F.count(F.lit(1)).alias("read"), F.count_if(~F.col(IS_VALID)).alias("invalid")
        ).first()
        orphan_count = 0
        if spec.parents:
            prepared.orphans = prepared.orphans.checkpoint()  # counted, then written
            orphan_count = prepared.orphans.count()
        rejects.write_rejects(prepared.rejects(run), lake.rejects_path(spec.name), run.batch_id)

        if keep_arrivals:
            newest = prepared.latest([spec.key, *ARRIVAL_COLUMNS])
            noted = arrival_state.note_arrivals(spark, lake, spec, newest, run.batch_id)
            if arrival_state.others_noted(lake, spec, run.batch_id):
                latest = prepared.latest([*spec.column_names, *ARRIVAL_COLUMNS])
                known = arrival_state.known_arrivals(spark, lake, spec, of=noted)
                prepared.survivors = survivors.not_superseded(latest, spec.key, known)

        curated = prepared.curated(run)
        staging = lake.staging_path(spec.name, run.batch_id)
        if tables.table_exists(spark, qualified, path):
            merge = tables.upsert(spark, curated, tdef, path, qualified, staging)
        else:
            tables.create_table(spark, curated, tdef, path, qualified, staging)
            written = spark.table(qualified)
            n = written.count()
            touched = tuple(r[0] for r in written.select(tdef.partition).distinct().collect())
            merge = tables.MergeReport(n, 0, touched, (), n)
    finally:
        prepared.held.unpersist()

    report = LoadReport(
        dataset=spec.name,
        read_rows=counts["read"],
        rejected_rows=counts["invalid"] + orphan_count,
        written_rows=merge.source_keys,
        source_keys=merge.source_keys,
        matched_keys=merge.matched_keys,
        table_rows_after=merge.table_rows_after,
        touched=merge.touched,
        emptied=merge.emptied,
        files=files,
    )
    log.info(
        "%s: read=%d rejected=%d written=%d duplicates=%d",
        spec.name,
        report.read_rows,
        report.rejected_rows,
        report.written_rows,
        report.duplicate_rows,
    )
    append_audit(spark, lake, run, report)
    return report


AUDIT_DDL = (
    "dataset string, batch_id string, read_rows bigint, rejected_rows bigint, duplicate_rows bigint, "
    "written_rows bigint, matched_keys bigint, table_rows_after bigint, files bigint, committed_at timestamp"
)


def append_audit(spark: SparkSession, lake: LakeLayout, run: RunInfo, report: LoadReport) -> None:
    """Append the counts of a load to the load audit: one entry for each dataset and batch."""
    row = (
        report.dataset, run.batch_id, report.read_rows, report.rejected_rows, report.duplicate_rows,
        report.written_rows, report.matched_keys, report.table_rows_after, report.files, run.run_at,
    )
    entry = spark.createDataFrame([row], AUDIT_DDL).coalesce(1)
    entry.write.mode("overwrite").parquet(f"{lake.audit_path()}/{report.dataset}/{run.batch_id}")


def read_audit(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """All entries of the load audit."""
    return spark.read.schema(AUDIT_DDL).option("recursiveFileLookup", "true").parquet(lake.audit_path())


def finished_load(spark: SparkSession, lake: LakeLayout, dataset: str, batch_id: str) -> LoadReport | None:
    """The counts of a load that has ended under this batch id, if any."""
    entry = f"{lake.audit_path()}/{dataset}/{batch_id}"
    if not tables.path_exists(f"{entry}/_SUCCESS"):
        return None
    row = spark.read.schema(AUDIT_DDL).parquet(entry).first()
    return LoadReport(
        dataset=dataset,
        read_rows=row["read_rows"],
        rejected_rows=row["rejected_rows"],
        written_rows=row["written_rows"],
        source_keys=row["written_rows"],
        matched_keys=row["matched_keys"],
        table_rows_after=row["table_rows_after"],
        files=row["files"],
    )


def load_all(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    lake: LakeLayout,
    run: RunInfo,
    datasets: tuple[str, ...] = ("products", "orders", "order_items"),
    keep_arrivals: bool = False,
) -> dict[str, LoadReport]:
    """Load datasets parents first, stopping at the first failure."""
    reports = {}
    for name in datasets:
        reports[name] = load_dataset(spark, raws[name], DATASETS[name], lake, run, keep_arrivals=keep_arrivals)
    return reports


def curated_table(spark: SparkSession, lake: LakeLayout, name: str) -> DataFrame:
    """A curated table through the catalog, columns in declared order."""
    return spark.table(lake.qualified(name)).select(*table_def(DATASETS[name]).columns)
