"""Key survivors: one row per business key, from the last file that sent it.

Files apply in order of ``file_modified_at`` and then ``source_file``; a later
file replaces every column of a key, whatever its event time. Applying files
one after another therefore leaves, for each key, a row of the last arrival
that holds a valid row of that key. We compute that directly as a grouped
maximum over ``struct(arrival, row)``: the aggregate is combined map-side
before the shuffle, so a key that holds a large share of all rows still
shuffles only one partial row per map task. Among several different rows of a
key in the same file the greatest row wins, which fixes one whole row.

To combine rows, a task sorts all that it reads. Where the rows are held, they are counted
first: keys with very many rows are combined like this, all others are dealt out as they are
and sorted in tasks of bounded size.

The key itself, and texts that repeat an instant or a day, are not sent along: they are
put back afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.datasets import ARRIVAL_COLUMNS, FILE_MODIFIED_AT, SOURCE_FILE, TEXT_OF


#: Rows that a task is to sort.
ROWS_PER_TASK = 100_000
#: Every so many rows, one is looked at to find keys with very many.
_LOOK_AT = 100


@dataclass(frozen=True)
class Spread:
    """How held rows are dealt out by key: over how many tasks, and the keys too large for one."""

    tasks: int
    large_keys: tuple = ()


def spread_of(held: DataFrame, key: str) -> Spread:
    """How to deal out rows that can be read again at little cost. It only affects speed."""
    seen = held.select(key).dropna().sample(1 / _LOOK_AT, seed=1).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = seen.where(F.col("_n") * _LOOK_AT > ROWS_PER_TASK).orderBy(F.desc("_n")).limit(100)
    return Spread(1 + held.count() // ROWS_PER_TASK, tuple(row[0] for row in large.collect()))


def latest_per_key(rows: DataFrame, key: str, columns: list[str], spread: Spread | None = None) -> DataFrame:
    """One row per non-NULL key: the latest arrival's row, all columns whole."""
    made = {c: TEXT_OF[c] for c in columns if c in TEXT_OF and TEXT_OF[c][0] in columns}
    # A text gives its place to what it is made from, so that rows compare as before.
    sent = dict.fromkeys(made[c][0] if c in made else c for c in columns if c != key)
    packed = F.struct(F.col(FILE_MODIFIED_AT).alias("_fma"), F.col(SOURCE_FILE).alias("_sf"), *[F.col(c) for c in sent])
    keyed = rows.filter(F.col(key).isNotNull()).select(key, packed.alias("_row"))
    best = keyed
    if spread:
        best = keyed.where(~F.col(key).isin(*spread.large_keys)) if spread.large_keys else keyed
        best = best.repartition(spread.tasks, key)
    best = best.groupBy(key).agg(F.max("_row").alias("_row"))
    if spread and spread.large_keys:
        large = keyed.where(F.col(key).isin(*spread.large_keys))
        best = best.unionByName(large.groupBy(key).agg(F.max("_row").alias("_row")))
    row = F.col("_row")
    values = {c: row[c] for c in sent} | {key: F.col(key)} | {c: text(row[source]) for c, (source, text) in made.items()}
    return best.select(*[values[c].alias(c) for c in columns])


def _with_applied(latest: DataFrame, key: str, applied: DataFrame) -> DataFrame:
    newest = applied.select(key, F.struct(FILE_MODIFIED_AT, SOURCE_FILE).alias("_applied"))
    return latest.join(newest, on=key, how="left")


def not_superseded(latest: DataFrame, key: str, applied: DataFrame) -> DataFrame:
    """Rows of ``latest`` whose key has no later arrival in ``applied``.

    Both hold the key and the arrival columns, one row per key. This keeps the order of files when they
    are applied in several batches, whatever their limits.
    """
    current = F.col("_applied").isNull() | (F.struct(FILE_MODIFIED_AT, SOURCE_FILE) >= F.col("_applied"))
    return _with_applied(latest, key, applied).where(current).drop("_applied", *ARRIVAL_COLUMNS)


def newer_than(latest: DataFrame, key: str, applied: DataFrame) -> DataFrame:
    """Rows of ``latest``, with their arrival, whose key has none so late in ``applied``."""
    newer = F.col("_applied").isNull() | (F.struct(FILE_MODIFIED_AT, SOURCE_FILE) > F.col("_applied"))
    return _with_applied(latest, key, applied).where(newer).drop("_applied")
