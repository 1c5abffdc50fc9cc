"""A positional inverted index over a corpus, and phrase search in it.

The index holds one row per document: the terms that occur in it, each with the
list of its word positions. It covers a given vocabulary, such as the words of a
set of test items, and is kept as a table whose rows stay where their documents
were read, so that a hot term is spread over all parts of the index.

A phrase is looked up from its rarest term: the positions of that term, less its
offset in the phrase, are the candidates; the lists of the next rarest terms,
shifted by their own offsets, are intersected with them one after another, and
most candidates are gone after one or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.byte_hashes import LIMIT, SpanHashes
from lakeloom.llm.proximity import find_near
from lakeloom.llm.tables import text_slices, written

#: Consecutive words that make a test item recognisable.
WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is part of a test item.
HIT_SHARE = 20
#: Test words that are searched for at once; more items take more passes.
BLOCK_WORDS = 2_000_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _long_word(data: np.ndarray) -> np.ndarray:
    """Hash of a word beyond the hash limit: that of its pieces' hashes."""
    pieces = [data[at : at + LIMIT] for at in range(0, len(data), LIMIT)]
    hashes = [SpanHashes(piece).spans(np.array([0]), np.array([len(piece)])) for piece in pieces]
    joined = np.concatenate(hashes).view(np.uint8)
    return SpanHashes(joined).spans(np.array([0]), np.array([len(joined)]))


def words(data: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words of lower-cased text; no word crosses an edge.

    A word is a run of ASCII letters and digits and of characters beyond ASCII.
    """
    values = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(values) + 1, bool)
    inside[:-1] = _WORD[values]
    before = np.concatenate([[False], inside[:-1]])
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = ~inside
    after[edges] = True
    stops = np.flatnonzero(after)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    hashes = [np.zeros(0, np.uint64)]
    at = 0
    while at < len(starts):
        # A buffer longer than the hash limit is hashed in pieces between words.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + LIMIT, side="right")))
        first, last = int(starts[at]), int(ends[to - 1])
        if last - first > LIMIT:
            hashes.append(_long_word(values[first:last]))
        else:
            hashes.append(SpanHashes(values[first:last]).spans(starts[at:to] - first, ends[at:to] - first))
        at = to
    return np.concatenate(hashes), starts


def _text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text."""
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    hashes, starts = words(b"".join(texts).lower(), ends)
    before = np.searchsorted(starts, np.concatenate([[0], ends]))
    return hashes, np.diff(before)


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Postings of the terms of ``vocabulary`` (sorted word hashes) in every document.

    Returns ``doc_id``, ``n_words``, ``terms`` (places in the vocabulary, ascending),
    ``counts`` (postings of each term) and ``positions`` (ascending for each term).
    """
    row = "doc_id long, n_words long, terms array<int>, counts array<int>, positions array<int>"
    names = ["doc_id", "n_words", "terms", "counts", "positions"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, "doc_id", "text"):
            hashes, sizes = _text_words(texts)
            if len(vocabulary):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
            else:
                place, known = np.zeros(0, np.int64), np.zeros(0, np.int64)
            firsts = np.cumsum(sizes) - sizes
            doc = np.repeat(np.arange(len(texts)), sizes)[known]
            order = np.argsort(doc * (len(vocabulary) + 1) + place[known], kind="stable")
            doc, term, position = doc[order], place[known][order], (known - firsts[doc])[order]
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
            lists = np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(texts)))]).astype(np.int32)
            posts = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
            columns = [
                pa.array(keys, pa.int64()),
                pa.array(sizes.astype(np.int64)),
                pa.ListArray.from_arrays(lists, pa.array(term[new].astype(np.int32))),
                pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(new, len(doc))).astype(np.int32))),
                pa.ListArray.from_arrays(posts, pa.array(position.astype(np.int32))),
            ]
            yield pa.record_batch(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(index, row)


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of up to ``WINDOW_WORDS`` terms and the items that hold them."""

    terms: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(items: list[tuple[str | None, np.ndarray]], window: int) -> Phrases:
        """``items``: their ids and terms. A short item is one phrase of its own."""
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, terms in items:
            for at in range(max(1, len(terms) - window + 1) if len(terms) else 0):
                owners.setdefault(tuple(terms[at : at + window].tolist()), set()).add(item)
        table = np.full((len(owners), window), -1, np.int32)
        for at, phrase in enumerate(owners):
            table[at, : len(phrase)] = phrase
        return Phrases(table, (table >= 0).sum(axis=1), [sorted(own - {None}) for own in owners.values()])


def term_frequencies(index: DataFrame, size: int) -> np.ndarray:
    """How often each term of the vocabulary occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            terms = batch.column("terms").flatten().to_numpy()
            total += np.bincount(terms, batch.column("counts").flatten().to_numpy(), size).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "times"])

    rows = index.select("terms", "counts").mapInArrow(count, "term int, times long").groupBy("term").agg(F.sum("times"))
    totals = np.zeros(size, np.int64)
    for term, times in rows.toLocalIterator():
        totals[term] = times
    return totals


def _occurrences(phrases: Phrases, frequencies: np.ndarray):
    """``(document, first word, phrase)`` of all occurrences in a batch of the index."""
    rarity = np.where(phrases.terms >= 0, frequencies[phrases.terms], np.iinfo(np.int64).max)
    offsets = np.argsort(rarity, axis=1, kind="stable")
    rarest = phrases.terms[np.arange(len(offsets)), offsets[:, 0]] if len(offsets) else np.zeros(0, np.int32)
    by_term = np.argsort(rarest, kind="stable")
    first = np.searchsorted(rarest[by_term], np.arange(len(frequencies) + 1))

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = batch.column("n_words").to_numpy()
        starts = np.cumsum(sizes) - sizes
        lists = batch.column("positions")
        doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        term = np.repeat(batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy())
        place = starts[doc] + lists.flatten().to_numpy()
        # The posting lists side by side: which term stands at each word of the batch.
        at_place = np.full(int(sizes.sum()), -2, np.int32)
        at_place[place] = term
        many = first[term + 1] - first[term]
        pick = np.repeat(np.arange(len(term)), many)
        phrase = by_term[np.repeat(first[term] - (np.cumsum(many) - many), many) + np.arange(len(pick))]
        own = doc[pick]
        begin = place[pick] - offsets[phrase, 0]
        fits = (begin >= starts[own]) & (begin + phrases.sizes[phrase] <= starts[own] + sizes[own])
        own, begin, phrase = own[fits], begin[fits], phrase[fits]
        for rank in range(1, offsets.shape[1]):
            offset = offsets[phrase, rank]
            wanted = phrases.terms[phrase, offset]
            holds = (wanted < 0) | (at_place[np.minimum(begin + offset, len(at_place) - 1)] == wanted)
            own, begin, phrase = own[holds], begin[holds], phrase[holds]
        return own, begin - starts[own], phrase

    return find


_FOUND = ["words", "items"]


def find_phrases(index: DataFrame, phrases: Phrases, frequencies: np.ndarray) -> DataFrame:
    """``index`` with the word positions (``words``) and ``items`` of phrases found.

    Hits of an earlier search in the same columns are kept and added to.
    """
    find = _occurrences(phrases, frequencies)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, begins, found = find(batch)
            order = np.argsort(docs, kind="stable")
            docs, begins, found = docs[order], begins[order], found[order]
            columns = [batch.column(name).to_pylist() for name in _FOUND]
            cuts = np.flatnonzero(np.diff(docs, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(docs)]):
                doc = int(docs[start])
                spans = set(zip(begins[start:end].tolist(), phrases.sizes[found[start:end]].tolist()))
                hit = {word for first, size in spans for word in range(first, first + size)}
                items = {item for phrase in set(found[start:end].tolist()) for item in phrases.items[phrase]}
                for column, new in zip(columns, (hit, items)):
                    column[doc] = sorted(new.union(column[doc]))
            kept = [batch.column(name) for name in batch.schema.names if name not in _FOUND]
            types = [pa.list_(pa.int32()), pa.list_(pa.string())]
            names = [name for name in batch.schema.names if name not in _FOUND] + _FOUND
            yield pa.record_batch([*kept, *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    for name, kind in zip(_FOUND, ("array<int>", "array<string>")):
        if name not in index.columns:
            index = index.withColumn(name, F.array().cast(kind))
    ordered = index.select(*[c for c in index.columns if c not in _FOUND], *_FOUND)
    return ordered.mapInArrow(search, ordered.schema)


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Test items as word hashes, in blocks of at most ``BLOCK_WORDS`` words or one item."""
    block: list[tuple[str | None, np.ndarray]] = []
    held = 0
    for item, text in items.toLocalIterator():
        hashes, _ = _text_words([(text or "").encode()])
        if block and held + len(hashes) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((item, hashes))
        held += len(hashes)
    if block:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, near: bool = False) -> DataFrame:
    """Which words of each document lie in a passage that a test item holds too.

    A passage is ``window`` consecutive words of an item, or a whole item that has
    fewer. ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document: ``doc_id``,
    ``n_words``, ``words`` (positions of hit words), ``items`` (ids of the items
    found, as sorted strings) and ``contaminated``: at least one hit word in
    ``HIT_SHARE`` words. NULL and empty texts have no words and are clean; an item
    without words is never found, and one without id hits words but is not listed.
    With ``near``, a column of this name lists the items of which a passage is at least
    near some place of the document: all its words stand there close together, in any order.

    Test items are read in blocks, each with a search of the whole index; all that
    is held of the rest is a number for each distinct test word.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    vocabulary = np.zeros(0, np.uint64)
    for block in _item_blocks(items):
        vocabulary = np.union1d(vocabulary, np.concatenate([hashes for _, hashes in block]))
    index = written(build_index(docs, vocabulary), "positional-index")
    frequencies = term_frequencies(index, len(vocabulary))
    found = index.withColumns({"words": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    if near:
        found = found.withColumn("near", F.array().cast("array<string>"))
    for block in _item_blocks(items):
        terms = [(item, np.searchsorted(vocabulary, hashes)) for item, hashes in block]
        phrases = Phrases.of(terms, window)
        found = find_phrases(found, phrases, frequencies)
        if near:
            found = find_near(found, phrases, frequencies)
    hits = F.size("words")
    contaminated = (hits > 0) & (F.lit(HIT_SHARE) * hits >= F.col("n_words"))
    names = ["doc_id", "n_words", "words", "items"]
    return found.select(*names, contaminated.alias("contaminated"), *(["near"] if near else []))
