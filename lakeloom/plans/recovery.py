"""Order lines that came before their product or order, loaded once the parents are there.

The quarantine keeps the file that each line came from, so a late line takes the place that
it would have had: it replaces rows of earlier files only. The quarantine itself stays as it is,
a record of what each batch rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import integrity, rejects, survivors, tables
from lakeloom.operators.datasets import ARRIVAL_COLUMNS, ORDER_ITEMS
from lakeloom.operators.validation import FAILED_RULES
from lakeloom.plans.arrival_state import known_arrivals, note_arrivals
from lakeloom.plans.loading import INGESTION_TIMESTAMP, curated_table, parent_key_sets, table_def
from lakeloom.workspace import LakeLayout, RunInfo


def orphaned_items(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Quarantined order lines that lacked nothing but a parent, with the file they came from."""
    ddl = f"{rejects.reject_ddl(list(ORDER_ITEMS.columns))}, source_file string, file_modified_at timestamp"
    lacking = F.array(*[F.lit(rule) for _, _, rule in ORDER_ITEMS.parents])
    found = rejects.read_rejects(spark, lake.rejects_path(ORDER_ITEMS.name), ddl)
    return found.where(F.size(F.array_except(FAILED_RULES, lacking)) == 0).select(*ORDER_ITEMS.column_names, *ARRIVAL_COLUMNS)


def recover_items(spark: SparkSession, lake: LakeLayout, run: RunInfo) -> DataFrame:
    """Load the orphaned lines whose parents have come; one row per id with its ``outcome``.

    ``present``: the table held the id before. ``recovered``: it does now. ``orphaned``: a
    parent is still missing. The batches must have been loaded with ``keep_arrivals``.
    """
    key, path = ORDER_ITEMS.key, lake.table_path(ORDER_ITEMS.name)
    qualified, staging = lake.qualified(ORDER_ITEMS.name), lake.staging_path(ORDER_ITEMS.name, run.batch_id)
    candidates = tables.finished_step(spark, f"{staging}/candidates", lambda: orphaned_items(spark, lake))
    held = tables.finished_step(
        spark,
        f"{staging}/held",
        lambda: curated_table(spark, lake, ORDER_ITEMS.name).join(candidates, key, "left_semi").select(key),
    )
    parents = parent_key_sets(spark, lake, ORDER_ITEMS)
    checks = [(fk, parents[parent], rule) for fk, parent, rule in ORDER_ITEMS.parents]
    flagged = integrity.flag_missing_parents(candidates, checks)
    complete = flagged.where(F.col(integrity.MISSING_RULE).isNull())
    latest = survivors.latest_per_key(complete, key, [*ORDER_ITEMS.column_names, *ARRIVAL_COLUMNS])
    newer = tables.finished_step(
        spark,
        f"{staging}/newer",
        lambda: survivors.newer_than(latest, key, known_arrivals(spark, lake, ORDER_ITEMS, of=latest)),
    )
    rows = newer.drop(*ARRIVAL_COLUMNS).withColumn(INGESTION_TIMESTAMP, run.stamp)
    tables.upsert(spark, rows, table_def(ORDER_ITEMS), path, qualified, staging)
    note_arrivals(spark, lake, ORDER_ITEMS, newer, run.batch_id)

    ids = candidates.select(key).distinct()
    before = held.distinct().withColumn("_before", F.lit(True))
    after = curated_table(spark, lake, ORDER_ITEMS.name).select(key).withColumn("_after", F.lit(True))
    outcome = F.when(F.col("_before"), "present").when(F.col("_after"), "recovered").otherwise("orphaned")
    return ids.join(before, key, "left").join(after, key, "left").select(key, outcome.alias("outcome"))
