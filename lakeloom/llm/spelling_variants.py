"""Spelling variants: words of a corpus that differ by one letter.

The words form a trie, held as a table of edges. A frontier of states ``(word, position,
node, edits)`` is joined with the edges of one level after the other: a state moves on
along every edge whose label its word continues with, or continues with but for one
letter, which uses up its edit. A state that ends with its word at the end of another
one has found a neighbour.

Near the root nearly every edge would have to be tried. If two words differ by one letter,
though, they share the first half of the word or the last half. So there are two tries,
one of the words and one of the words read backwards, and each state starts behind the
first half of its word. An edge is tried only if the letter after it can follow.

Levels are one letter deep at first and grow with depth, so words of any length need few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import written

SHORTEST = 6
FEWEST = 5
#: A word is a variant of a near one that is at least this many times as frequent.
RATIO = 5
_WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands its counts on.
_HELD = 200_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            # Bytes lower-case A to Z alone.
            counts.update(_WORD.findall((text.as_py() or b"").lower().decode()))
            if len(counts) > _HELD:
                yield counted()
                counts = Counter()
    yield counted()


def frequent_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: words of at least 6 letters that occur at least 5 times in all texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. NULL has no words.
    """
    counts = docs.select("text").mapInArrow(_count, "word string, n long")
    total = counts.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= FEWEST)


def depths(longest: int) -> list[int]:
    """Letters before each level of the trie: one more at first, a quarter more later."""
    found = [0]
    while found[-1] < longest:
        found.append(found[-1] + max(1, found[-1] // 4))
    return found


def _node(way: str, letters: Column) -> Column:
    """A trie node: the letters on the way to it. Neighbours are compared exactly at the end."""
    return F.xxhash64(way, letters)


def _edges(paths: DataFrame, above: int, below: int) -> DataFrame:
    """Edges of one level: ``(node, label, child)``, the letters that follow, whether a word ends.

    ``follow`` has one bit for each letter, which some letters share.
    """
    after = F.substring("path", below + 1, 1)
    bit = F.when(after != "", F.expr(f"shiftleft(1L, ascii(substring(path, {below + 1}, 1)) % 64)")).otherwise(0)
    return (
        paths.where(F.length("path") > above)
        .groupBy(
            _node("way", F.substring("path", 1, above)).alias("node"),
            F.substring("path", above + 1, below - above).alias("label"),
            _node("way", F.substring("path", 1, below)).alias("child"),
        )
        .agg(F.bit_or(bit).alias("follow"), F.max(after == "").alias("ends"))
    )


#: States behind an edge: its label is read as it is, or with one letter changed, added or missing.
_MOVES = """inline(array(
    if(substring(path, place + 1, length(label)) = label,
       named_struct('place', place + length(label), 'edits', edits), null),
    if(edits = 0 and place + length(label) <= length(path)
         and levenshtein(substring(path, place + 1, length(label)), label, 1) = 1,
       named_struct('place', place + length(label), 'edits', 1), null),
    if(edits = 0 and place + length(label) < length(path)
         and levenshtein(substring(path, place + 1, length(label) + 1), label, 1) = 1,
       named_struct('place', place + length(label) + 1, 'edits', 1), null),
    if(edits = 0 and place + length(label) - 1 <= length(path)
         and levenshtein(substring(path, place + 1, length(label) - 1), label, 1) = 1,
       named_struct('place', place + length(label) - 1, 'edits', 1), null)
))"""
#: Whether a state behind an edge can go on: without an edit left, its next letter must follow.
_OPEN = """place is not null and (edits = 0 or if(
    place = length(path), ends, shiftright(follow, ascii(substring(path, place + 1, 1)) % 64) & 1 = 1))"""


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: all pairs of distinct words that differ by one letter, both ways round.

    ``words`` has one row for each ``word``. One letter is added, missing or replaced;
    words of fewer than two letters have no neighbours here.
    """
    forward = words.select(F.lit(0).alias("way"), F.col("word").alias("path"))
    paths = written(forward.union(words.select(F.lit(1), F.reverse("word"))), "trie-paths")
    levels = depths(paths.agg(F.max(F.length("path"))).first()[0] or 0)
    half = F.floor(F.length("path") / 2)
    begun = F.array_max(F.filter(F.array(*map(F.lit, levels)), lambda depth: depth <= half))
    starts = paths.where(F.length("path") > 1).withColumn("place", begun)
    moved = found = None
    for above, below in pairwise(levels):
        frontier = starts.where(F.col("place") == above).select(
            "way", "path", "place", F.lit(0).alias("edits"), _node("way", F.substring("path", 1, above)).alias("node")
        )
        if moved is not None:
            frontier = frontier.union(moved.where("place < length(path) or edits = 0"))
        edges = _edges(paths, above, below).withColumnRenamed("node", "parent")
        next_letter = F.expr("edits = 0 or substring(path, place + 1, 1) = substring(label, 1, 1)")
        steps = frontier.join(edges, (F.col("node") == F.col("parent")) & next_letter).select(
            "way", "path", F.expr(_MOVES), F.col("child").alias("node"), "follow", "ends"
        )
        moved = written(steps.where(_OPEN).drop("follow", "ends"), "trie-frontier")
        ended = moved.where("place = length(path) and edits = 1").select("way", "path", "node")
        found = ended if found is None else found.union(ended)
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    ends = paths.select(_node("way", F.col("path")).alias("node"), F.col("path").alias("other"))
    pairs = found.join(ends, "node").where(F.levenshtein("path", "other", 2) == 1)
    turned = [F.when(F.col("way") == 0, F.col(c)).otherwise(F.reverse(c)) for c in ("path", "other")]
    return pairs.select(turned[0].alias("word"), turned[1].alias("near")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from each word ends."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("_beyond"))
        joined = written(roots.join(beyond, "root", "left"), "roots")
        if joined.where("_beyond is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("_beyond", "root").alias("root"))


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with the more frequent word that it is a variant of.

    ``words`` has ``word`` and ``n``. A word's ``form`` is its most frequent near word (of
    equals the first in code-point order) if that has at least 5 times its ``n``; else
    NULL, as is ``form_n``. ``root`` is where the forms lead, the word itself if it has
    none; ``n_near`` counts the near words. Each form is more frequent than its variant,
    so no chain of forms is long.
    """
    words = written(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= RATIO * F.col("n")
    known = written(
        words.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
