"""A quality classifier that learns which passages of a document to listen to.

A document is a bag of passages with one label. Each passage is described by the
make-up of its characters and the repetition of its words, and encoded by a small
layer. Gated attention, learned from the document labels alone, weighs the
passages, and the weighted sum is scored. Scoring is a few matrix products over
all passages of a slice of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.byte_hashes import LIMIT, SpanHashes
from lakeloom.llm.tables import text_slices

PASSAGE_BYTES = 600
#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 4000
#: Passages that one document gives to the fit at most, spread over its length.
TRAINING_PASSAGES = 64
ENCODED, GATES = 16, 8
THRESHOLD = 0.7

#: Character classes: other, lower case, capitals, digits, blanks, line ends,
#: sentence marks, further ASCII marks, bytes beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[9, 32]], _CLASS[[10, 13]] = 4, 5
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 7
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 6
_CLASS[128:] = 8
CLASSES = 9
FEATURES = CLASSES + 5


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (1 at least)."""
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_of = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text_of)) - (np.cumsum(counts) - counts)[text_of]
    starts = (np.cumsum(sizes) - sizes)[text_of] + sizes[text_of] * number // counts[text_of]
    lengths = np.diff(np.append(starts, len(data)))
    passages = len(starts)
    owner = np.repeat(np.arange(passages), lengths)
    classes = np.bincount(owner * CLASSES + _CLASS[data], minlength=passages * CLASSES).reshape(-1, CLASSES)
    blank = (_CLASS[data] == 4) | (_CLASS[data] == 5)
    word = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.zeros(0, np.int64)
    ends = np.append(word[1:], len(data)) if len(word) else word
    hashes = np.zeros(len(word), np.uint64)
    for at in range(0, len(data), LIMIT - (1 << 16)):
        # A word reaches up to the next one; at the rim of a buffer it may be cut.
        own = slice(*np.searchsorted(word, [at, at + LIMIT - (1 << 16)]))
        part = SpanHashes(data[at : at + LIMIT])
        hashes[own] = part.spans(word[own] - at, np.minimum(ends[own] - at, part.size))
    place = owner[word]
    words = np.bincount(place, minlength=passages)
    again = np.zeros(len(word), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (place[1:] == place[:-1])
    # Passage number on top, word hash below: one sort puts equal words side by side.
    keys = np.sort((place.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.diff(keys, prepend=np.uint64(2**64 - 1)) != 0
    some = np.maximum(words, 1)
    features = np.column_stack([
        classes / np.maximum(lengths, 1)[:, None],
        np.log1p(lengths),
        lengths / some / 10,
        np.bincount(place, again, passages) / some,
        np.bincount((keys >> np.uint64(40)).astype(np.int64), fresh, passages) / some,
        np.log1p(counts[text_of]),
    ])
    return features, counts


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the passage encoder, the attention and the score."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -8, 8)

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score of each text from the features of its passages."""
        return _forward(self.weights, self.encode(features), counts)["score"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    first = np.cumsum(counts) - counts
    hidden = np.tanh(x @ w["encoder"] + w["encoder_bias"])
    signal = np.tanh(hidden @ w["signal"])
    gate = 1 / (1 + np.exp(-hidden @ w["gate"]))
    logit = (signal * gate) @ w["attention"]
    power = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), counts))
    share = power / np.repeat(np.add.reduceat(power, first), counts)
    whole = np.add.reduceat(share[:, None] * hidden, first)
    score = 1 / (1 + np.exp(-(whole @ w["score"] + w["score_bias"])))
    return {"hidden": hidden, "signal": signal, "gate": gate, "share": share, "whole": whole, "score": score}


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 300, seed: int = 5) -> AttentionModel:
    """Fit the model to documents (bags of ``counts`` passages) with 0/1 labels."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    model = AttentionModel(center, scale, {})
    x = model.encode(features)
    random = np.random.default_rng(seed)
    shapes = {
        "encoder": (x.shape[1], ENCODED), "encoder_bias": (ENCODED,), "signal": (ENCODED, GATES),
        "gate": (ENCODED, GATES), "attention": (GATES,), "score": (ENCODED,), "score_bias": (1,),
    }
    w = {name: random.normal(0, 0.3, shape) * (not name.endswith("bias")) for name, shape in shapes.items()}
    mean = {name: np.zeros_like(value) for name, value in w.items()}
    square = {name: np.zeros_like(value) for name, value in w.items()}
    first = np.cumsum(counts) - counts
    for step in range(1, steps + 1):
        f = _forward(w, x, counts)
        error = (f["score"] - labels) / len(labels)
        d_whole = np.repeat(error[:, None] * w["score"], counts, axis=0)
        d_share = (d_whole * f["hidden"]).sum(axis=1)
        inner = np.repeat(np.add.reduceat(f["share"] * d_share, first), counts)
        d_logit = f["share"] * (d_share - inner)
        d_mixed = d_logit[:, None] * w["attention"]
        d_signal = d_mixed * f["gate"] * (1 - f["signal"] ** 2)
        d_gate = d_mixed * f["signal"] * f["gate"] * (1 - f["gate"])
        d_hidden = f["share"][:, None] * d_whole + d_signal @ w["signal"].T + d_gate @ w["gate"].T
        d_hidden *= 1 - f["hidden"] ** 2
        slopes = {
            "encoder": x.T @ d_hidden, "encoder_bias": d_hidden.sum(axis=0), "signal": f["hidden"].T @ d_signal,
            "gate": f["hidden"].T @ d_gate, "attention": (f["signal"] * f["gate"]).T @ d_logit,
            "score": f["whole"].T @ error, "score_bias": error.sum(keepdims=True),
        }
        for name, slope in slopes.items():
            slope = slope + 1e-5 * w[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            w[name] = w[name] - 0.03 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(center, scale, w)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in text_slices(batches, "quality", "text"):
        features, counts = passage_features(texts)
        rows = []
        for end, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
            own = np.unique(np.linspace(end - count, end - 1, min(count, TRAINING_PASSAGES)).astype(int))
            rows.append(features[own].astype("<f4").tobytes())
        yield pa.record_batch([pa.array(keys, pa.int32()), pa.array(rows, pa.binary())], names=["quality", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``.

    At most ``documents`` labelled rows are used, by a hash of their id; the model
    has a fixed size, so more labels than that hardly change it. None without labels.
    """
    sample = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(_passages, "quality int, features binary").collect()
    if not rows:
        return None
    rows = sorted(rows, key=lambda row: (row[0], bytes(row[1])))
    bags = [np.frombuffer(row[1], "<f4").reshape(-1, FEATURES).astype(float) for row in rows]
    return fit(np.concatenate(bags), np.array([len(bag) for bag in bags]), np.array([row[0] for row in rows], float))


def quality_score(model: AttentionModel | None) -> Callable[[str], Column]:
    """A column function from a text column to its quality score (0 to 1).

    NULL counts as an empty text, which is one passage without characters. Without a
    model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        batch = pa.record_batch([pa.nulls(len(texts), pa.int8()), pa.array(texts, pa.large_string())], names=["key", "text"])
        parts = [model.scores(*passage_features(own)) for _, own in text_slices(iter([batch]), "key", "text")]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score
