"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that also occur in reference
text of a language; the language that needs the fewest phrases for the text's
length wins. A suffix automaton of the reference text knows all its substrings,
so a phrase grows by one lookup a character and ends where no lookup is left.

Many pieces of text are parsed side by side, one character of each at a time, so
a step is a few numpy operations over all pieces of a slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import text_slices

#: Excerpts for each language, and characters of each: a reference has about 48,000 characters.
EXCERPTS = 160
EXCERPT_CHARS = 300
#: Characters that are parsed in one go; a phrase ends with its piece.
PIECE_CHARS = 256
PAD, GAP, STRANGE, FIRST_LETTER = range(4)
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the substrings of ``text``; it starts in 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 < length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
            else:
                link[state] = target
        last = state
    return moves


class Parser:
    """Counts the phrases of texts against reference text of several languages.

    Letters are symbols of one byte. Where the references have more letters than that,
    as Chinese or Korean text has, the rarer ones are written as two symbols each, which
    tells 15,876 letters apart.
    """

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in references]
        points = [_points(text) for _, text in references]
        seen, times = np.unique(np.concatenate(points), return_counts=True) if points else (np.zeros(0, np.uint32),) * 2
        kept = _letters()[seen]
        seen = seen[kept][np.argsort(-times[kept].astype(np.int64), kind="stable")]
        room = 255 - FIRST_LETTER
        # Symbols set apart for first halves of letters, and as many for second halves.
        halves = min(room // 2, 1 + math.isqrt(len(seen) - room) + 1) if len(seen) > room else 0
        alone, paired = np.split(seen, [room - 2 * halves])
        paired = paired[: halves * halves]
        self.classes = np.where(_letters(), STRANGE, GAP).astype(np.uint8)
        self.classes[alone] = np.arange(FIRST_LETTER, FIRST_LETTER + len(alone))
        self.width = FIRST_LETTER + len(alone) + 2 * halves
        self.second_halves = None
        if halves:
            first, second = np.divmod(np.arange(len(paired)), halves)
            self.classes[paired] = FIRST_LETTER + len(alone) + first
            self.second_halves = np.zeros(len(self.classes), np.uint8)
            self.second_halves[paired] = FIRST_LETTER + len(alone) + halves + second
        self.tables = [self._table(self.clean(text)) for text in points]

    def clean(self, points: np.ndarray) -> np.ndarray:
        """Letter classes of a text; whatever lies between words is one gap."""
        classes = self.classes[points]
        if self.second_halves is not None:
            classes = np.stack([classes, self.second_halves[points]], axis=1).ravel()
            classes = classes[classes != PAD]
        return classes[(classes != GAP) | np.append(classes[1:] != GAP, True)]

    def _table(self, text: np.ndarray) -> tuple[np.ndarray, int]:
        """Next state by state and symbol, and the first of the states that begin a phrase.

        States are multiples of the width. A symbol that does not continue a
        phrase leads to a copy of the state it begins a new one with.
        """
        moves = suffix_automaton(text.tolist())
        fresh = len(moves)
        table = np.full((fresh + self.width, self.width), -1, np.int32)
        for state, targets in enumerate(moves):
            table[state, list(targets)] = list(targets.values())
        start = table[0].copy()
        table[fresh:] = table[np.maximum(start, 0)]
        begins = np.arange(fresh, fresh + self.width, dtype=np.int32)
        table = np.where(table < 0, begins, table)
        table[0] = begins
        table[:, PAD] = 0
        return (table * self.width).ravel(), fresh * self.width

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each cleaned text in each language."""
        sizes = np.array([len(text) for text in texts])
        pieces = -(-sizes // PIECE_CHARS)
        rows = np.zeros((int(pieces.sum()), PIECE_CHARS), np.uint8)
        flat = rows.ravel()
        first = (np.cumsum(pieces) - pieces) * PIECE_CHARS
        for at, text in zip(first.tolist(), texts):
            flat[at : at + len(text)] = text
        steps = np.ascontiguousarray(rows.T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        result = np.zeros((len(texts), len(self.tables)))
        for number, (table, fresh) in enumerate(self.tables):
            state = np.zeros(len(rows), np.int32)
            count = np.zeros(len(rows), np.int32)
            for symbols in steps:
                state = table[state + symbols]
                count += state >= fresh
            result[:, number] = np.bincount(owner, count, len(texts))
        return result


@cache
def _parser(references: tuple[tuple[str, str], ...]) -> Parser:
    """One parser for each Python worker."""
    return Parser(references)


def reference_texts(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> tuple[tuple[str, str], ...]:
    """Reference text of each language from rows of ``doc_id``, ``text`` and ``lang``.

    At most ``excerpts`` documents are taken for each language, by a hash of their
    id, and ``chars`` characters of each, from anywhere in the text: a model of a
    fixed size, whatever the corpus. Rows without text or language are passed over.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.lit(1), F.length("text") - chars)) + 1
    picked = (
        labelled.where("lang is not null and length(trim(text)) > 0")
        .select("lang", F.xxhash64("doc_id").alias("order"), F.substring("text", place.cast("int"), F.lit(chars)).alias("text"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("rank") <= excerpts)
    )
    texts: dict[str, list[str]] = {}
    for language, text in picked.orderBy("lang", "rank").select("lang", "text").collect():
        texts.setdefault(language, []).append(text)
    return tuple((language, "\n".join(parts)) for language, parts in texts.items())


def identify_languages(docs: DataFrame, references: tuple[tuple[str, str], ...]) -> DataFrame:
    """``doc_id``, ``language`` and ``score`` of every whole text.

    ``score`` is the second-best language's share of the phrases of the best two:
    0.5 where they tie, near 1 where the text is plainly in one language. Ties go to
    the language first in ``references``. Texts that are NULL or have no letter, and
    all texts if there is no reference, are ``und`` with score 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(references)
        for keys, texts in text_slices(batches, "doc_id", "text", 1 << 21):
            cleaned = [parser.clean(_points(text.decode())) for text in texts]
            known = np.array([bool((text != GAP).any()) for text in cleaned]) & bool(references)
            counts = parser.phrases(cleaned)
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if known.any():
                best = counts.argmin(axis=1)
                names[known] = np.array(parser.languages, object)[best[known]]
                low = np.sort(counts, axis=1)[known]
                scores[known] = low[:, 1] / (low[:, 0] + low[:, 1]) if len(references) > 1 else 1.0
            columns = [pa.array(keys, pa.int64()), pa.array(names.tolist(), pa.string()), pa.array(scores)]
            yield pa.record_batch(columns, names=["doc_id", "language", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, language string, score double")
