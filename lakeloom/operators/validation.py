"""Split typed rows into valid and invalid ones, naming the rules each fails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.datasets import DatasetSpec

FAILED_RULES = "failed_rules"
IS_VALID = "is_valid"


def failed_rules(rules: tuple[tuple[str, object], ...], extra: Column | None = None) -> Column:
    """Array of the names of rules that are TRUE, in rule order.

    A rule that evaluates to NULL passes, so ``coalesce(rule, false)``. An
    optional caller predicate is checked last under the name ``business_rule``.
    """
    broken = {name: F.coalesce(rule(), F.lit(False)) for name, rule in rules}
    if extra is not None:
        broken["business_rule"] = F.coalesce(extra, F.lit(False))
    none = F.array().cast("array<string>")
    if not broken:
        return none
    names = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in broken.items()]))
    return F.when(reduce(Column.__or__, broken.values()), names).otherwise(none)


def tag_rules(df: DataFrame, spec: DatasetSpec, extra: Column | None = None) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` to every typed row; no row is dropped."""
    tagged = df.withColumn(FAILED_RULES, failed_rules(spec.rules, extra))
    return tagged.withColumn(IS_VALID, F.size(F.col(FAILED_RULES)) == 0)
