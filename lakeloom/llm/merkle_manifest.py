"""A Merkle manifest of a dataset: one digest for all, and a witness for every row.

Every row is a leaf, each group of rows (such as the documents of one source) a
subtree, and the group's roots are the leaves of the tree above them. Who holds the
root can check any row with its witness, the digests beside its way up, without
reading the rest.

Leaves are appended one by one. Complete subtrees wait for their siblings, and every
leaf carries the witness that it has so far; when the siblings are there, the witnesses
below them grow by one step and the joined node is appended one level up. Long groups
are cut into aligned blocks, each in one task. The roots of the blocks are appended
in the same way, and what they gain is added to the witnesses of their leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeloom.llm.tables import written

#: Nodes that are joined to one.
WIDTH = 3
#: Levels of a block: a task holds ``WIDTH ** BLOCK_LEVELS`` leaves at a time.
BLOCK_LEVELS = 7
_DIGEST = 32


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: str) -> Column:
    """Digest of a row's values: each with its size in bytes before it, NULL as ``-``."""
    values = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


class OpenSubtrees:
    """Subtrees that wait for their siblings, with the witnesses of their leaves so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[bytes]] = []
        self.waiting: list[list[tuple[str, int, int]]] = [[]]

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, (leaf, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append(node)
        if len(self.waiting[level]) == WIDTH:
            self._join(level)

    def _join(self, level: int) -> None:
        nodes, self.waiting[level] = self.waiting[level], []
        digests = [node[0] for node in nodes]
        for place, (_, first, end) in enumerate(nodes):
            others = bytes.fromhex("".join(digests[:place] + digests[place + 1 :]))
            for leaf in range(first, end):
                self.witnesses[leaf].append(others)
        self._add(level + 1, (digest(*digests), nodes[0][1], nodes[-1][2]))

    def close(self, levels: int) -> str:
        """Join what still waits, up to the root ``levels`` above the leaves."""
        for level in range(levels):
            if self.waiting[level]:
                self._join(level)
        return self.waiting[levels][0][0]


def _witnessed(held: list[pa.RecordBatch], tree: OpenSubtrees, levels: int) -> Iterator[pa.RecordBatch]:
    """The leaves of a whole block with ``witness`` and ``root``."""
    root = tree.close(min(height(held[0].column("size")[0].as_py()), levels))
    first = 0
    for part in held:
        witnesses = [b"".join(steps) for steps in tree.witnesses[first : first + len(part)]]
        first += len(part)
        added = [pa.array(witnesses, pa.binary()), pa.array([root] * len(part), pa.string())]
        yield pa.record_batch([*part.columns, *added], names=[*part.schema.names, "witness", "root"])


def _append_blocks(levels: int):
    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree = OpenSubtrees()
        for batch in batches:
            places = batch.column("place").to_pylist()
            starts = [i for i, place in enumerate(places) if place % WIDTH**levels == 0]
            for first, end in pairwise([0, *starts, len(places)]):
                if first == end:
                    continue
                if held and places[first] % WIDTH**levels == 0:
                    yield from _witnessed(held, tree, levels)
                    held, tree = [], OpenSubtrees()
                held.append(batch.slice(first, end - first))
                for leaf in held[-1].column("node").to_pylist():
                    tree.append(leaf)
        if held:
            yield from _witnessed(held, tree, levels)

    return append


def _placed(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its group, from 0, and the group's ``size``.

    The rows are sorted across tasks; only one row for each task and group is counted on.
    """
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = written(
        nodes.orderBy(group, *order).withColumns({"_task": F.spark_partition_id(), "_within": within}), "ordered-nodes"
    )
    runs = ordered.groupBy(group, "_task").agg(F.count("*").alias("_rows"), F.min("_within").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group,
        "_task",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("size"),
    )
    placed = ordered.join(runs, [group, "_task"]).withColumn("place", F.col("_within") + F.col("_before"))
    return placed.drop("_task", "_within", "_before")


def _trees(nodes: DataFrame, group: str, levels: int) -> DataFrame:
    """Add ``witness`` and ``root`` to the placed nodes of each group's tree."""
    leaves_of_block = WIDTH**levels
    block = F.floor(F.col("place") / leaves_of_block)
    schema = StructType(nodes.schema.fields).add("witness", "binary").add("root", "string")
    ready = nodes.withColumn("_block", block).repartition(group, "_block").sortWithinPartitions(group, "place")
    leaves = written(ready.drop("_block").mapInArrow(_append_blocks(levels), schema), "witnesses")
    longest = leaves.agg(F.max("size")).first()[0]
    if longest is None or longest <= leaves_of_block:
        return leaves
    blocks = leaves.where(F.col("place") % leaves_of_block == 0).select(
        group,
        block.alias("place"),
        F.ceil(F.col("size") / leaves_of_block).alias("size"),
        F.col("root").alias("node"),
    )
    above = _trees(blocks, group, levels).select(
        group, F.col("place").alias("_block"), F.col("witness").alias("_above"), F.col("root").alias("_root")
    )
    return (
        leaves.withColumn("_block", block)
        .join(above, [group, "_block"])
        .withColumns({"witness": F.concat("witness", "_above"), "root": F.col("_root")})
        .drop("_block", "_above", "_root")
    )


def manifest(
    rows: DataFrame, group: str, order: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """The columns of ``rows`` with each row's place in the tree and its witness.

    ``leaf`` holds the rows' digests (see ``row_digest``). Rows stand in their ``group``
    by ``order``, equal ones by ``leaf``; NULL comes first in both. Adds ``subroot`` and
    ``root``, ``witness`` (the digests beside the way from leaf to root, level by level,
    as bytes) and ``steps`` (place and size in the group, place and number of the groups),
    which replace columns of these names. An empty table has no rows and no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness", "steps")]
    packed = rows.select(
        # NULL needs a value of its own that sorts first: groups meet in joins.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        F.col(order).alias("order"),
        F.col(leaf).alias("node"),
        F.struct(*kept).alias("row"),
    )
    leaves = _trees(_placed(written(packed, "leaves"), "group", ["order", "node"]), "group", block_levels)
    tops = leaves.where("place = 0").select(F.lit(0).alias("all"), "group", F.col("root").alias("node"))
    groups = _trees(_placed(tops, "all", ["group"]), "all", block_levels).select(
        "group",
        F.col("witness").alias("_above"),
        F.col("root").alias("_top"),
        F.array("place", "size").alias("_steps"),
    )
    return leaves.join(groups, "group").select(
        "row.*",
        F.col("root").alias("subroot"),
        F.col("_top").alias("root"),
        F.concat("witness", "_above").alias("witness"),
        F.concat(F.array("place", "size"), F.col("_steps")).alias("steps"),
    )


def fold(leaf: str, witness: bytes, steps: list[int]) -> str:
    """The root that a leaf and its witness give."""
    beside = witness.hex()
    node, used = leaf, 0
    for place, size in zip(steps[::2], steps[1::2]):
        while size > 1:
            own = place % WIDTH
            others = min(WIDTH, size - place + own) - 1
            before, after = used + 2 * _DIGEST * own, used + 2 * _DIGEST * others
            node = digest(beside[used:before], node, beside[before:after])
            used, place, size = after, place // WIDTH, -(-size // WIDTH)
    return node


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, witness: pd.Series, steps: pd.Series) -> pd.Series:
    """``fold`` for columns: equals the manifest's root if the row is what it was."""
    return pd.Series([fold(*row) for row in zip(leaf, witness, steps)], dtype=object)
