"""SimHash fingerprints of documents, and the groups of near copies they form.

A fingerprint has one bit for each position at which over half of a document's
shingle hashes have a one. Two fingerprints are linked if they differ in at most
``radius`` bits; a group is everything reachable over links.

The search is exact. The 64 bits are cut into ``radius + 2`` blocks: two
fingerprints within the radius agree in at least two whole blocks, so only
fingerprints that share some pair of blocks are compared. The comparison is
bit-sliced: one machine word holds the same bit of 64 fingerprints, and
carry-save counters add up the differing bits of 64 pairs at once, saturating
beyond the radius. A word whose pairs are all beyond the radius is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.tables import text_slices, written

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints that one comparison block holds; larger buckets are compared
#: block against block in different tasks.
BLOCK = 8192
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as an unsigned number; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(spaces + 1).tolist()]
        ends = [*spaces.tolist()[shingle_words - 1 :], len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed long, one row per input row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, "doc_id", "text"):
            values = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(values)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def neighbours(values: np.ndarray, radius: int) -> np.ndarray:
    """Packed matrix: bit ``j`` of row ``i`` says that values ``i`` and ``j`` are within the radius.

    Bits are little-endian in words of 64; a value is its own neighbour.
    """
    count = len(values)
    words = -(-count // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((words * 64, 64), np.uint8)
    padded[:count] = bits
    planes = np.packbits(padded.T.copy(), axis=1, bitorder="little").view(np.uint64)
    valid = np.packbits(np.arange(words * 64) < count, bitorder="little").view(np.uint64)
    result = np.zeros((count, words), np.uint64)
    strip = max(1, (1 << 18) // words)
    levels = (radius + 1).bit_length()
    for start in range(0, count, strip):
        rows = np.repeat(np.arange(start, min(count, start + strip)), words)
        columns = np.tile(np.arange(words), len(rows) // words)
        counters = [np.zeros(len(rows), np.uint64) for _ in range(levels)]
        # A counter that starts at its top minus the radius overflows just beyond it.
        spare = (1 << levels) - 1 - radius
        for level in range(levels):
            if spare >> level & 1:
                counters[level][:] = _ALL
        over = ~valid[columns]
        for plane in range(64):
            carry = planes[plane][columns] ^ np.where(bits[rows, plane], _ALL, np.uint64(0))
            for level in range(levels):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            over |= carry
            if plane % 8 == 7:
                left = over != _ALL
                if not left.all():
                    rows, columns, over = rows[left], columns[left], over[left]
                    counters = [counter[left] for counter in counters]
        result[rows, columns] = ~over
    return result


def linked_roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of the first value of its group among ``values``."""
    near = neighbours(values, radius)
    roots = np.arange(len(values))
    seen = np.zeros(near.shape[1], np.uint64)
    linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
    for node in linked.tolist():
        if int(seen[node // 64]) >> (node % 64) & 1:
            continue
        group, fresh = np.zeros_like(seen), near[node]
        while fresh.any():
            group |= fresh
            members = np.flatnonzero(np.unpackbits(fresh.view(np.uint8), bitorder="little"))
            fresh = np.bitwise_or.reduce(near[members], axis=0) & ~group
        seen |= group
        roots[np.flatnonzero(np.unpackbits(group.view(np.uint8), bitorder="little"))] = node
    return roots


def _shared_blocks(radius: int) -> Column:
    """One key for each pair of bit blocks: the pair's number and its bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in (i, j))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _links(radius: int):
    """Compare the fingerprints of whole groups, many small groups at a time."""

    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        values, nodes = rows.column("fingerprint").to_numpy(), rows.column("node").to_numpy()
        roots = linked_roots(values.view(np.uint64), radius)
        own = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.record_batch([pa.array(nodes[own]), pa.array(nodes[roots[own]])], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            groups = batch.column("bucket").to_numpy()
            ends = [*(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            start = 0
            if held and len(groups) and held[-1].column("bucket")[-1].as_py() != groups[0] and count > BLOCK // 8:
                yield compare(held)
                held, count = [], 0
            for at, end in enumerate(ends):
                # A group is never cut; the last one may go on in the next batch.
                if at + 1 < len(ends) and count + end - start > BLOCK // 8:
                    held.append(batch.slice(start, end - start))
                    yield compare(held)
                    held, count, start = [], 0, end
            held.append(batch.slice(start))
            count += len(groups) - start
        if held:
            yield compare(held)

    return link


def near_copies(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for ``doc_id, fingerprint`` rows.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included. Equal fingerprints are one node, so exact copies are never compared.
    Documents without words share fingerprint zero and so form one group, together
    with whatever lies within the radius of zero.
    """
    prints = written(prints, "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    keyed = nodes.select("fingerprint", "node", F.explode(_shared_blocks(radius)).alias("key"))
    keyed = keyed.select("fingerprint", "node", F.xxhash64("key.pair", "key.bits").alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    # A bucket of several blocks is compared as pairs of blocks.
    crowded = keyed.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("count") / F.lit(BLOCK)))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    spread = crowded.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    spread = spread.select(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), "fingerprint", "node"
    )
    links = spread.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "a long, b long")
    groups = connected_components(links)
    labelled = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
