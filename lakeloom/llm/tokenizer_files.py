"""Exact, fast encoders for two kinds of public tokenizer files.

Both read a ``tokenizers`` JSON file and give the ids that library gives with
``add_special_tokens=False``. Words go through a merge table of ``tiktoken``,
which needs the vocabulary only; texts outside the simple case (special token
strings, white space beyond ASCII) go through the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow.fs as pafs
import regex
import tiktoken
from tokenizers import Tokenizer

from lakeloom.llm.byte_hashes import LIMIT, SpanHashes
from lakeloom.llm.word_units import UnitTable, unit_starts

#: How byte-level encoders cut a text before merging; a zero byte ends a text.
BYTE_LEVEL_PATTERN = r"""\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?![^\s\x00])|\s+"""
#: How the lower-case word encoder cuts a text; what lies between is dropped.
WORD_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+""")
WORD_END = "</w>"
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")
_PLAIN_WORD = re.compile("[\x01-\x7f\xc0-\xd6\xd8-\xf6\xf8-\xff]*")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_text_file(path: str) -> str:
    """A small text file from a local path or any store that pyarrow knows."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    store, name = pafs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        return file.read().decode()


class TokenizerFile:
    """Encoder of whole texts for one tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t["content"].encode() for t in settings["added_tokens"]]
        self.joins_tokens = settings["decoder"] is None
        size = self.library.get_vocab_size()
        self.tokens = [self.library.id_to_token(i) or "" for i in range(size)]
        self.by_word = settings["model"].get("end_of_word_suffix") == WORD_END
        letters = _byte_letters()
        ranks: dict[bytes, int] = {}
        for token, number in settings["model"]["vocab"].items():
            if token.encode() in self.specials:
                continue
            ends = self.by_word and token.endswith(WORD_END)
            body = bytes(letters[c] for c in (token[: -len(WORD_END)] if ends else token))
            # A word's end is written as a zero byte, which merges first of all.
            ranks[body + b"\0" if ends else body] = number
        self.merges = tiktoken.Encoding(
            "file", pat_str=r"[^\x00]*\x00" if self.by_word else BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.zero = ranks[b"\0"]
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[number for body, number in ranks.items() if len(body) > 1 and body.endswith(b"\0")]] = True
        self.table = UnitTable(self._encode_words if self.by_word else self._encode_pieces)

    def _encode_pieces(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte-level units, all in one call with zero bytes between them."""
        odd = [i for i, unit in enumerate(units) if b"\0" in unit]
        own = {i: self.library.encode(units[i].decode(), add_special_tokens=False).ids for i in odd}
        joined = b"\0".join(b"" if i in own else unit for i, unit in enumerate(units)) + b"\0"
        ids = np.array(self.merges.encode_ordinary(joined.decode()), np.uint32)
        ends = np.flatnonzero(ids == self.zero)
        counts = np.diff(ends, prepend=-1) - 1
        if not own:
            return np.delete(ids, ends), counts
        parts = np.split(ids, ends + 1)
        parts = [np.array(own[i], np.uint32) if i in own else part[:-1] for i, part in enumerate(parts[:-1])]
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def _encode_words(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units of a tokenizer that lower-cases and marks word ends."""
        words: list[str] = []
        owners: list[int] = []
        own: dict[int, list[int]] = {}
        for at, unit in enumerate(units):
            text = unit.decode()
            if _PLAIN_WORD.fullmatch(text):
                found = WORD_PATTERN.findall(unicodedata.normalize("NFC", text).lower())
                words += found
                owners += [at] * len(found)
            else:
                own[at] = self.library.encode(text, add_special_tokens=False).ids
        ids = np.array(self.merges.encode_ordinary("\0".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        counts = np.bincount(owners, np.diff(ends, prepend=-1), len(units)).astype(np.int64)
        if not own:
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        parts = [np.array(own.get(i, part), np.uint32) for i, part in enumerate(parts)]
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def needs_library(self, text: bytes) -> bool:
        """Whether a text must be encoded as a whole by the library."""
        if len(text) > LIMIT or any(s in text for s in self.specials):
            return True
        return not self.by_word and not text.isascii() and bool(_WIDE_SPACE.search(text.decode()))

    def encode_whole(self, text: bytes) -> np.ndarray:
        return np.array(self.library.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the library gives for the ids, special tokens included."""
        if self.joins_tokens:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def encode_texts(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of each text; the texts together should fit in one hash buffer."""
        whole = {i for i, text in enumerate(texts) if self.needs_library(text)}
        plain = [b"" if i in whole else text for i, text in enumerate(texts)]
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(plain), np.uint8)
        if len(data) > LIMIT:
            for text in texts:
                yield from self.encode_texts([text])
            return
        starts = unit_starts(data, ends - sizes)
        stops = np.append(starts[1:], len(data)) if len(starts) else starts
        ids, counts = self.table.ids_of(data, SpanHashes(data), starts, stops)
        before = np.concatenate([[0], np.cumsum(counts)])
        first = before[np.searchsorted(starts, ends - sizes)]
        last = before[np.searchsorted(starts, ends)]
        for i in range(len(texts)):
            yield self.encode_whole(texts[i]) if i in whole else ids[first[i] : last[i]]


@cache
def tokenizer_file(definition: str) -> TokenizerFile:
    """One encoder per Python worker and definition, with the words it has met."""
    return TokenizerFile(definition)
