"""One ingestion run from the command line.

``spark-submit lakeloom/run.py --bucket s3://shop --lake s3://shop/lake`` loads the raw zone of
a bucket into the curated tables, checks them and archives the raw files. A run that broke off is
finished by the same command with its ``--batch-id``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

if __package__ is None:  # started as a file
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from lakeloom.plans.batch import BatchResult, run_batch
from lakeloom.sources.listing import list_objects
from lakeloom.sources.raw_zone import read_raw_zone
from lakeloom.workspace import LakeLayout, RunInfo


def arguments(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Load, check and archive one batch of raw files.")
    parser.add_argument("--bucket", required=True, help="location that holds the raw zone, raw/")
    parser.add_argument("--lake", required=True, help="location of the curated tables")
    parser.add_argument("--database", default="", help="catalog database; by default named after the lake")
    parser.add_argument("--run-at", type=dt.datetime.fromisoformat, help="run time; UTC unless it names a zone")
    parser.add_argument("--batch-id", help="id of this run, or of the broken-off run to finish")
    parser.add_argument("--allow-empty-tables", action="store_true", help="archive even if a table has no rows")
    return parser.parse_args(args)


def main(spark: SparkSession, args: list[str] | None = None) -> BatchResult:
    """Run the batch that the arguments name."""
    given = arguments(args)
    chosen = {"batch_id": given.batch_id} if given.batch_id else {}
    if given.run_at:
        chosen["run_at"] = given.run_at if given.run_at.tzinfo else given.run_at.replace(tzinfo=dt.timezone.utc)
    run = RunInfo(**chosen)
    print(f"batch id {run.batch_id}")
    lake = LakeLayout(given.lake.rstrip("/"), given.database)
    listing = list_objects(spark, given.bucket, ["raw"])
    check = False if given.allow_empty_tables else None
    return run_batch(spark, read_raw_zone(spark, given.bucket), lake, run, listing, given.bucket, check_rows=check)


if __name__ == "__main__":
    main(SparkSession.builder.appName("lakeloom").getOrCreate()).counts.show(truncate=False)
