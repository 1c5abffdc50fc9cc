"""Proximity search in the positional index: phrases whose words stand close together.

A phrase is near a place of a document if all of its words stand there within a stretch half
as long again as the phrase, in any order and with other words between them. This finds test
items that were reworded lightly or put in another order, which exact search misses.

The search starts at the postings of a phrase's rarest word. The lists of its other words,
rarest first, are looked up around each of them, and a place is given up at the first word
that is missing there. What is left is checked stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from lakeloom.llm.phrase_index import Phrases

#: Places that are looked at together.
CHUNK = 1 << 18
_PLACE_BITS = 40


def stretch(size: np.ndarray) -> np.ndarray:
    """Words within which all words of a phrase of ``size`` words have to stand."""
    return size + size // 2


def _near(phrases: Phrases, frequencies: np.ndarray):
    """``(document, phrase)`` of all phrases near any place of a batch of the index."""
    rarity = np.where(phrases.terms >= 0, frequencies[phrases.terms], np.iinfo(np.int64).max)
    terms = np.take_along_axis(phrases.terms, np.argsort(rarity, axis=1, kind="stable"), axis=1).astype(np.int64)
    by_term = np.argsort(terms[:, 0], kind="stable")
    first = np.searchsorted(terms[by_term, 0], np.arange(len(frequencies) + 1))
    reach = stretch(phrases.sizes)

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = batch.column("n_words").to_numpy()
        ends = np.cumsum(sizes)
        starts = ends - sizes
        lists = batch.column("positions")
        doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        term = np.repeat(batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()).astype(np.int64)
        place = starts[doc] + lists.flatten().to_numpy()
        postings = np.sort(term << _PLACE_BITS | place)

        def stands(wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Whether the wanted term has a posting from ``low`` to before ``high``."""
            key = wanted << _PLACE_BITS
            return (wanted < 0) | (np.searchsorted(postings, key | low) < np.searchsorted(postings, key | high))

        many = first[term + 1] - first[term]
        used = np.flatnonzero(many)
        totals = np.cumsum(many[used])
        found = [np.zeros((0, 2), np.int64)]
        cuts = np.searchsorted(totals, np.arange(CHUNK, (totals[-1] if len(totals) else 0) + CHUNK, CHUNK), side="right")
        for part in np.split(used, np.unique(cuts)):
            count = many[part]
            pick = np.repeat(part, count)
            phrase = by_term[np.repeat(first[term[part]] - (np.cumsum(count) - count), count) + np.arange(len(pick))]
            own, anchor = doc[pick], place[pick]
            for rank in range(1, terms.shape[1]):
                low = np.maximum(anchor - reach[phrase] + 1, starts[own])
                holds = stands(terms[phrase, rank], low, np.minimum(anchor + reach[phrase], ends[own]))
                own, anchor, phrase = own[holds], anchor[holds], phrase[holds]
            # Every stretch over the anchor, until one of them holds all words.
            for back in range(int(reach.max(initial=0))):
                low = np.maximum(anchor - back, starts[own])
                high = np.minimum(anchor - back + reach[phrase], ends[own])
                whole = high > anchor
                for rank in range(1, terms.shape[1]):
                    at = np.flatnonzero(whole)
                    whole[at] = stands(terms[phrase[at], rank], low[at], high[at])
                found.append(np.unique(np.stack([own[whole], phrase[whole]], axis=1), axis=0))
                own, anchor, phrase = own[~whole], anchor[~whole], phrase[~whole]
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]

    return find


def find_near(index: DataFrame, phrases: Phrases, frequencies: np.ndarray) -> DataFrame:
    """``index`` with ``near``: sorted ids of the items with a phrase near any place.

    Items found by an earlier search in the same column are kept.
    """
    find = _near(phrases, frequencies)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found = find(batch)
            near = batch.column("near").to_pylist()
            cuts = np.flatnonzero(np.diff(docs, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(docs)]):
                doc = int(docs[start])
                new = {item for phrase in found[start:end].tolist() for item in phrases.items[phrase]}
                near[doc] = sorted(new.union(near[doc]))
            yield batch.set_column(batch.schema.get_field_index("near"), "near", pa.array(near, pa.list_(pa.string())))

    if "near" not in index.columns:
        index = index.withColumn("near", F.array().cast("array<string>"))
    return index.mapInArrow(search, index.schema)
