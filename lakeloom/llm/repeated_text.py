"""Find and remove long strings that occur more than once in a corpus.

Every document is parsed into phrases: a rolling hash over short strings picks
trigger positions, and each trigger owns the run of ``length``-byte strings in
whose middle it has the smallest hash. Such a phrase, with the margins its
strings reach into, depends on the text around it alone, so copies of a passage
are parsed into the same phrases wherever they stand, and no string of that
length is without a trigger.

The parse of the whole corpus is one narrow table of phrase numbers. Grouping it
gives the dictionary of distinct phrases with their counts:

* a trigger that occurs once owns no repeated string: most of a corpus ends here;
* a phrase that occurs twice or more is repeated as a whole;
* only phrases at the rim of a repeated passage, which share their trigger with
  other phrases but differ from some of them, are looked into, one representative
  for each distinct phrase. They are cut into blocks of a few strings, which are
  judged in the same way by the bytes that their strings share; only in the blocks
  where a passage begins or ends are strings compared one by one.

Strings are ordered by hash, not alphabetically: equal strings have to meet, and
nothing here reads the order of different ones. All groups are sums or joins that
Spark can split, so a passage that a third of the documents share is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.llm.byte_hashes import SpanHashes
from lakeloom.llm.tables import SLICE_BYTES, text_slices, written

#: A trigger spans this share of a string. Longer ones meet fewer chance repeats,
#: such as common lines, but lie closer together.
TRIGGER_SHARE = 0.5
SHORTEST = 50
#: Strings of a block: fewer make more blocks to compare, more leave more single strings.
BLOCK = 16
_PLACE = np.uint64((1 << 23) - 1)


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by first value."""
    reach, low = 1, values
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def trigger_bytes(length: int) -> int:
    return int(length * TRIGGER_SHARE)


def phrases(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, first, strings, trigger, phrase)`` arrays: the phrases of the texts.

    ``first`` is the first byte in the text and ``strings`` the number of
    ``length``-byte strings that start in the phrase.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    starts = ends - [len(text) for text in texts]
    step = SLICE_BYTES
    for offset in range(0, max(1, len(joined) - length + 1), step):
        data = joined[offset : offset + step + length - 1]
        if len(data) < length:
            return
        hashes = SpanHashes(data)
        triggers = hashes.windows(trigger_bytes(length))
        placed = (triggers & ~_PLACE) | np.arange(len(triggers), dtype=np.uint64)
        owner = (lowest_in_window(placed, length - trigger_bytes(length) + 1) & _PLACE).astype(np.int64)
        inside = np.zeros(len(owner) + 1, np.int64)
        long = ends - starts >= length
        np.add.at(inside, np.clip(starts[long] - offset, 0, len(owner)), 1)
        np.add.at(inside, np.clip(ends[long] - length + 1 - offset, 0, len(owner)), -1)
        at = np.flatnonzero(np.cumsum(inside)[:-1])
        if not len(at):
            continue
        new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(owner[at], prepend=-1) != 0))
        first, last = at[new], at[np.append(new[1:], len(at)) - 1]
        text = np.searchsorted(ends, first + offset, side="right")
        yield text, first + offset - starts[text], last - first + 1, triggers[owner[first]], hashes.spans(first, last + length)


def _parse(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, "row", "text"):
            names = np.array(keys, np.int64)
            for text, first, strings, trigger, phrase in phrases(texts, length):
                columns = [names[text], first, strings, trigger.view(np.int64), phrase.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["row", "first", "strings", "trigger", "phrase"])

    return parse


def blocks(data: np.ndarray, strings: int, length: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``(first, core, whole, hashes)`` for every block of a phrase's strings.

    ``data`` holds the phrase with its margins. Blocks are laid out from the trigger,
    so equal strings of two phrases stand in blocks with the same core: the bytes
    that all strings of a full block share. ``whole`` covers the strings that the
    phrase has of the block, and ``hashes`` are theirs, one by one.
    """
    spans = SpanHashes(data)
    values = spans.windows(length)
    trigger = int(np.argmin(spans.windows(trigger_bytes(length)) & ~_PLACE))
    edges = np.arange(trigger % BLOCK - BLOCK, strings, BLOCK)
    edges = edges[edges + BLOCK > 0]
    firsts, ends = np.maximum(edges, 0), np.minimum(edges + BLOCK, strings)
    cores = spans.spans(edges + BLOCK - 1, edges + length)
    wholes = spans.spans(firsts, ends + length - 1)
    for first, end, core, whole in zip(firsts.tolist(), ends.tolist(), cores.view(np.int64), wholes.view(np.int64)):
        yield first, core, whole, values[first:end].view(np.int64)


def _blocks(length: int):
    """The blocks of the phrases listed beside a text."""

    def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for key, text, rims in zip(batch.column("row").to_pylist(), texts, batch.column("rims").to_pylist()):
                data = np.frombuffer(text.as_py(), np.uint8)
                held = [
                    (core, whole, key, rim["first"] + first, rim["alone"], hashes)
                    for rim in rims
                    for first, core, whole, hashes in blocks(
                        data[rim["first"] : rim["first"] + rim["strings"] + length - 1], rim["strings"], length
                    )
                ]
                *columns, hashes = zip(*held)
                ends = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes)))
                names = ["core", "whole", "row", "first", "alone", "strings"]
                yield pa.record_batch([*map(pa.array, columns), lists], names=names)

    return cut_blocks


def _with_row(docs: DataFrame) -> DataFrame:
    """Documents with a number for their content, the same for fully equal rows."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def repeated_strings(docs: DataFrame, length: int = 400, keep_one: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else.

    Returns ``row`` (the number that ``doc_id`` and ``text`` of a document hash to)
    and ``runs``: an array of ``first`` byte and number of ``strings``, in no order;
    documents without repeats are left out. With ``keep_one``, one occurrence of each
    string is not listed: the first in the document with the lowest ``row``, so that
    a passage stays whole in one place.
    """
    if length < SHORTEST:
        raise ValueError(f"repeats have at least {SHORTEST} bytes")
    texts = _with_row(docs.select("doc_id", "text")).where(F.octet_length("text") >= length).select("row", "text")
    parse = written(
        texts.mapInArrow(_parse(length), "row long, first long, strings long, trigger long, phrase long"), "parse"
    )
    # Written tables stand on both sides of the joins: Spark can then split a hot key.
    triggers = written(
        parse.groupBy("trigger")
        .agg(F.count("*").alias("times"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
        .where("times > 1")
        .select("trigger", "mixed"),
        "triggers",
    )
    place = F.struct("row", "first")
    shared = parse.join(triggers, "trigger")
    dictionary = written(
        shared.groupBy("phrase").agg(F.count("*").alias("copies"), F.min(place).alias("shown")), "dictionary"
    )
    known = written(
        shared.join(dictionary, "phrase").select(
            "row",
            "first",
            "strings",
            (F.col("copies") == 1).alias("alone"),
            (place == F.col("shown")).alias("shown"),
            "mixed",
        ),
        "repeated-phrases",
    )
    rims = known.where("mixed and shown").groupBy("row").agg(F.collect_list(F.struct("first", "strings", "alone")).alias("rims"))
    parts = written(
        texts.join(rims, "row").mapInArrow(
            _blocks(length), "core long, whole long, row long, first long, alone boolean, strings array<long>"
        ),
        "blocks",
    )
    cores = written(
        parts.groupBy("core")
        .agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed"), F.min(place).alias("kept"))
        .where("times > 1")
        .drop("times"),
        "cores",
    )
    met = parts.join(cores, "core")
    strings = written(
        met.where("mixed")
        .select("row", F.col("first").alias("start"), "alone", F.posexplode("strings").alias("step", "string"))
        .select("string", "row", (F.col("start") + F.col("step")).alias("first"), "alone"),
        "strings",
    )
    repeated = strings.groupBy("string").agg(F.count("*").alias("times"), F.min(place).alias("kept")).where("times > 1")
    if keep_one:
        whole = known.where("not alone and not shown")
        block = met.where(~F.col("mixed") & (place != F.col("kept")))
        single = strings.join(repeated, "string").where(place != F.col("kept"))
    else:
        whole = known.where("not alone")
        block = met.where("alone and not mixed")
        single = strings.where("alone").join(repeated, "string", "left_semi")
    runs = (
        whole.select("row", "first", "strings")
        .union(block.select("row", "first", F.size("strings").cast("long")))
        .union(single.select("row", "first", F.lit(1).cast("long")))
    )
    return runs.groupBy("row").agg(F.collect_list(F.struct("first", "strings")).alias("runs"))


def covered(size: int, firsts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes the listed strings cover."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, firsts, 1)
    np.add.at(change, firsts + counts + length - 1, -1)
    return np.cumsum(change)[:-1] > 0


def _cut(length: int, whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text").cast(pa.large_binary()), batch.column("_runs")):
                data = text.as_py()
                if data is None or not own.is_valid:
                    rows.append((len(data or b""), 0, 0, data or b""))
                    continue
                values = np.frombuffer(data, np.uint8)
                runs = own.values
                gone = covered(len(data), runs.field("first").to_numpy(), runs.field("strings").to_numpy(), length)
                if whole_characters:
                    leads = np.flatnonzero(values & 0xC0 != 0x80)
                    gone = np.repeat(np.maximum.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(data), int(gone.sum()), spans, values[~gone].tobytes()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            added = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
            names = [name for name in batch.schema.names if name != "_runs"]
            yield pa.record_batch([*(batch.column(n) for n in names), *added], names=[*names, *ADDED])

    return cut


ADDED = ["n_bytes", "n_removed", "n_spans", "kept"]


def remove_repeats(
    docs: DataFrame, length: int = 400, keep_one: bool = False, whole_characters: bool = False
) -> DataFrame:
    """Every document without the bytes that strings repeated in the corpus cover.

    A byte goes if any string of ``length`` bytes over it also starts anywhere else
    in ``docs``, in the same document or another. All occurrences go, or with
    ``keep_one`` all but one. Matches do not cross documents. With
    ``whole_characters``, a character that loses a byte goes too, so what is left is
    text. Returns the columns of ``docs`` and ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept`` (binary), which replace columns of these names; one
    row per input row. NULL and short texts lose nothing and keep no or all bytes;
    fully equal rows of ``doc_id`` and ``text`` lose the same.
    """
    runs = repeated_strings(docs, length, keep_one).select(F.col("row").alias("_row"), F.col("runs").alias("_runs"))
    texts = docs.drop(*ADDED).withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = texts.join(runs, "_row", "left").drop("_row")
    schema = StructType([f for f in rows.schema.fields if f.name != "_runs"])
    for name in ADDED:
        schema = schema.add(name, "binary" if name == "kept" else "long")
    return rows.mapInArrow(_cut(length, whole_characters), schema)
