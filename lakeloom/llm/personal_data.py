"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain cases. A skip-chain conditional random field finds more:
its nodes are the tokens with a digit or an at sign, each with a label (a kind, or none).
Neighbouring tokens share a potential, and so do all tokens of a text that are alike,
however far apart, such as a phone number and its last seven digits. Messages pass along
both until every token has heard from the others; tokens inside a plain case are certain
of their label, so a form that no pattern knows is found by its likeness to one that is.

Alike tokens are tied to one shared node and not to each other, so a token that a text
repeats very often costs no more than any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.labelled_contacts import labelled_texts
from lakeloom.llm.tables import text_slices

KINDS = ["email", "ip", "card", "phone"]
#: Neighbouring tokens are one span if they have at most this many digits, by kind.
MOST_DIGITS = [0, 0, 19, 15]
#: Texts that a task looks through at a time, in bytes.
SLICE = 1 << 20
#: Steps that a message travels.
ROUNDS = 12
#: Least probability of a span that no pattern finds.
SURE = 0.9
SPANS = "array<struct<kind string, start int, end int>>"

_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all plain cases, in order; kinds may overlap."""
    found = []
    last = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in _MAILBOX:
            start -= 1
        if start < host.start():
            last = host.end()
            found.append((start, 0, last))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGITS.sub("", match[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


_MARKED = re.compile(r"[0-9@]\S*")
_EDGE = "()[]{}<>\"'.,;:!?*#&$%=|"
#: Words before a token that tell its kind, in a few languages.
_CONTEXT = [
    re.compile(r"mail|correo|courriel", re.I), re.compile(r"\b(?:ip|host|server|address|adresse)\b", re.I),
    re.compile(r"card|karte|carte|tarjeta|visa|master", re.I), re.compile(r"phone|call|tel|fax|mobil|handy|móvil|number|\bring", re.I),
]
_SHAPES = [
    re.compile(p)
    for p in (
        r"^[0-9]+$", r"^[0-9.,]+$", r"^[0-9-]+$", r"^[0-9]{3}-[0-9]{4}$", r"^[0-9]{2,4}-[0-9]{3,4}-[0-9]{4}$", r"^[0-9]{4}$", r"^0[0-9]+$",
        r"^(?:19|20)[0-9]{2}\b", r"^[0-9]+[:/][0-9]+", r"^[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{1,4}$", r"[A-Za-z]", r"^[^@]+@[^@]+$", r"^@",
        r"^[0-9]{1,3}([.-])[0-9]{1,3}\1[0-9]{1,3}\1[0-9]{1,3}$", r"^[0-9]{4}([.-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    )
]
_SIZES = [0, 1, 3, 4, 5, 7, 8, 10, 14, 20]
N_FEATURES = 1 + len(_SHAPES) + len(_SIZES) + len(_CONTEXT) + 2 + len(KINDS)


@dataclass
class Tokens:
    """The nodes of some texts and the ties between them."""

    spans: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray
    ties: np.ndarray  # (first node, second node, 0 for neighbours or 1 for alike tokens)
    nodes: int  # tokens, then one shared node for each set of alike ones


def _tokens_of(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _MARKED.finditer(text):
        start, end = match.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = end
        while start < end and text[start] in _EDGE:
            start += 1
        while start < end and text[end - 1] in _EDGE:
            end -= 1
        if start < end:
            yield start, end


def _likeness(token: str, digits: str) -> str | None:
    """What alike tokens share: the last digits of a number, or who an address names."""
    if "@" in token:
        return token.split("@")[0].lower() + "@"
    return digits[-7:] if len(digits) >= 6 else None


def tokens(texts: list[str], plain: list[list[tuple[int, int, int]]]) -> Tokens:
    """Nodes, features and ties of the tokens of texts with the given plain spans."""
    spans, features, ties, alike = [], [], [], {}
    for number, text in enumerate(texts):
        own = iter(plain[number])
        known = next(own, None)
        last = None
        for start, end in _tokens_of(text):
            token, node = text[start:end], len(spans)
            digits = _NOT_DIGITS.sub("", token)
            while known and known[2] <= start:
                known = next(own, None)
            row = [0]
            row += [1 + i for i, shape in enumerate(_SHAPES) if shape.search(token)]
            row.append(len(_SHAPES) + sum(len(digits) >= size for size in _SIZES))
            base = 1 + len(_SHAPES) + len(_SIZES)
            before = text[max(0, start - 24) : start]
            row += [base + i for i, words in enumerate(_CONTEXT) if words.search(before)]
            base += len(_CONTEXT)
            row += [base] * before.endswith("(") + [base + 1] * before.endswith("+")
            if known and known[0] < end:
                row.append(base + 2 + known[1])
            features.append(row)
            spans.append((number, start, end))
            if last is not None and start - last <= 2:
                ties.append((node - 1, node, 0))
            last = end
            like = _likeness(token, digits)
            if like:
                alike.setdefault((number, like), []).append(node)
    matrix = np.zeros((len(spans), N_FEATURES), np.float32)
    for node, row in enumerate(features):
        matrix[node, row] = 1
    nodes = len(spans)
    for members in alike.values():
        if len(members) > 1:
            ties += [(member, nodes, 1) for member in members]
            nodes += 1
    return Tokens(spans, matrix, np.array(ties, np.int64).reshape(-1, 3), nodes)


def _normal(logs: np.ndarray) -> np.ndarray:
    """Log probabilities along the last axis."""
    logs = logs - logs.max(axis=-1, keepdims=True)
    return logs - np.log(np.exp(logs).sum(axis=-1, keepdims=True))


def _passed(beliefs: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Messages from beliefs ``(tie, label)`` through the potentials ``[label, label]``."""
    beliefs = beliefs - beliefs.max(axis=1, keepdims=True)
    return _normal(np.log(np.exp(beliefs) @ np.exp(potentials) + 1e-30))


def pass_messages(
    own: np.ndarray, ties: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log marginals of every node, and what each tie's first and second node believe without it.

    ``own`` holds each node's log potentials and ``potentials[kind]`` those of a tie's
    labels. Exact where ties form no circle and are at most ``rounds`` steps apart.
    """
    first, second, kind = ties.T
    there = np.zeros((len(ties), own.shape[1]))
    back = np.zeros_like(there)
    sides = [np.flatnonzero(kind == chosen) for chosen in range(len(potentials))]
    for step in range(rounds + 1):
        beliefs = own.astype(float)
        np.add.at(beliefs, second, there)
        np.add.at(beliefs, first, back)
        from_first, from_second = beliefs[first] - back, beliefs[second] - there
        if step < rounds:
            for some, table in zip(sides, potentials):
                there[some] = _passed(from_first[some], table)
                back[some] = _passed(from_second[some], table.T)
    return _normal(beliefs), from_first, from_second


@dataclass(frozen=True)
class Field:
    """Learned weights: of features for each label, and of label pairs for each kind of tie."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, found: Tokens) -> np.ndarray:
        own = np.zeros((found.nodes, len(KINDS) + 1))
        own[: len(found.spans)] = found.features @ self.weights
        return np.exp(pass_messages(own, found.ties, self.potentials)[0][: len(found.spans)])


def gradients(field: Field, found: Tokens, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how much observed labels exceed expected ones, for all weights of the field."""
    size = len(KINDS) + 1
    own = np.zeros((found.nodes, size))
    own[: len(found.spans)] = found.features @ field.weights
    nodes, from_first, from_second = pass_messages(own, found.ties, field.potentials)
    pairs = from_first[:, :, None] + field.potentials[found.ties[:, 2]] + from_second[:, None, :]
    pairs = _normal(pairs.reshape(len(pairs), -1)).reshape(pairs.shape)
    tokens_only = slice(len(found.spans))
    weights = found.features.T @ (np.eye(size)[labels[tokens_only]] - np.exp(nodes[tokens_only]))
    seen = np.zeros_like(pairs)
    seen[np.arange(len(seen)), labels[found.ties[:, 0]], labels[found.ties[:, 1]]] = 1
    change = seen - np.exp(pairs)
    return weights, np.stack([change[found.ties[:, 2] == kind].sum(axis=0) for kind in (0, 1)])


def true_labels(found: Tokens, spans: list[list[tuple[int, int, str]]]) -> np.ndarray:
    """Labels of all nodes; alike tokens share the label of one that has a kind, if any."""
    labels = np.zeros(found.nodes, np.int64)
    for node, (number, start, end) in enumerate(found.spans):
        for first, last, kind in spans[number]:
            if first < end and start < last:
                labels[node] = 1 + KINDS.index(kind)
    shared = found.ties[found.ties[:, 2] == 1]
    np.maximum.at(labels, shared[:, 1], labels[shared[:, 0]])
    return labels


@cache
def personal_data_field(texts: int = 300, steps: int = 100) -> Field:
    """The field, learned from made-up texts. Some plain cases are hidden from it, so that
    it learns from shape, context and likeness too."""
    known = labelled_texts(texts)
    plain = [plain_spans(text) if i % 3 else [] for i, (text, _) in enumerate(known)]
    found = tokens([text for text, _ in known], plain)
    labels = true_labels(found, [spans for _, spans in known])
    size = len(KINDS) + 1
    values = [np.zeros((N_FEATURES, size)), np.zeros((2, size, size))]
    squares = [np.full_like(value, 1e-6) for value in values]
    for _ in range(steps):
        for value, square, change in zip(values, squares, gradients(Field(*values), found, labels)):
            change = change - 0.3 * value
            square += change**2
            value += 0.6 * change / np.sqrt(square)
    return Field(*values)


def all_spans(texts: list[str], field: Field) -> Iterator[tuple[list, list]]:
    """For each text the plain spans, and those with the field's added."""
    plain = [plain_spans(text) for text in texts]
    found = tokens(texts, plain)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    chances = field.marginals(found) if found.spans else np.zeros((0, 1))
    covered = found.features[:, -len(KINDS) :].any(axis=1)
    best = chances.argmax(axis=1)
    sure = (best > 0) & (chances.max(axis=1, initial=0) >= SURE) & ~covered
    neighbours = set(found.ties[found.ties[:, 2] == 0][:, 1].tolist())
    for node in np.flatnonzero(sure).tolist():
        number, start, end = found.spans[node]
        kind = int(best[node]) - 1
        own = added[number]
        if node in neighbours and own and own[-1][1:] == (kind, found.spans[node - 1][2]):
            digits = _NOT_DIGITS.sub("", texts[number][own[-1][0] : end])
            if len(digits) <= MOST_DIGITS[kind]:
                start = own.pop()[0]
        own.append((start, kind, end))
    for base, more in zip(plain, added):
        # A number of one or two digits is no phone or card by itself.
        yield base, sorted([*base, *(span for span in more if span[2] - span[0] >= 6)])


def _named(span: tuple[int, int, int]) -> dict:
    return {"kind": KINDS[span[1]], "start": span[0], "end": span[2]}


def _find(field: Field):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for keys, texts in text_slices(batches, "doc_id", "text", SLICE):
            found = list(all_spans([text.decode() for text in texts], field))
            columns = [pa.array([list(map(_named, pair[side])) for pair in found], kind) for side in (0, 1)]
            yield pa.record_batch([pa.array(keys, pa.int64()), *columns], ["doc_id", "plain", "spans"])

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, plain, spans)`` of every document: its plain cases, and all that was found.

    Spans have a ``kind``, and ``start`` and ``end`` in characters; they are sorted by start,
    then in the order of ``KINDS``. NULL and texts without personal data have none; repeated
    rows give repeated rows. Work on one text needs memory in proportion to its numbers.
    """
    return docs.select("doc_id", "text").mapInArrow(_find(personal_data_field()), f"doc_id long, plain {SPANS}, spans {SPANS}")
