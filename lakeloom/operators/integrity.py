"""Foreign-key checks of child rows against the keys of their parent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_RULE = "_missing_rule"


def distinct_keys(parent: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """The distinct non-NULL key set of a parent table, projected to one column."""
    return parent.select(F.col(key).alias(as_name or key)).filter(F.col(as_name or key).isNotNull()).distinct()


#: Missing keys are sent to all tasks up to this number.
BROADCAST_KEYS = 2_000_000


def flag_missing_parents(rows: DataFrame, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``_missing_rule``: the rule of the first parent a row does not find.

    ``parents`` lists ``(foreign key column, parent key set, rule name)`` in the
    order they are checked, so a row missing two parents is attributed to the
    first one only. Only the distinct foreign keys meet the parents' keys; those
    without a parent, as a rule few, are stored and joined to the rows, which then
    stay where they are. Needs a checkpoint folder.
    """
    flagged = rows
    chain = None
    for i, (fk, keys, rule) in enumerate(parents):
        marker = f"_missing_parent_{i}"
        present = keys.select(F.col(keys.columns[0]).alias(fk))
        missing = rows.select(fk).dropna().distinct().join(present, fk, "left_anti").checkpoint()
        few = missing.count() <= BROADCAST_KEYS
        marked = missing.withColumn(marker, F.lit(True))
        flagged = flagged.join(F.broadcast(marked) if few else marked, on=fk, how="left")
        cond = F.col(marker).isNotNull() | F.col(fk).isNull()
        chain = F.when(cond, F.lit(rule)) if chain is None else chain.when(cond, F.lit(rule))
    result = flagged.withColumn(MISSING_RULE, chain if chain is not None else F.lit(None).cast("string"))
    return result.select(*rows.columns, MISSING_RULE)
