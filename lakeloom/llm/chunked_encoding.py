"""Encode a corpus with a byte-pair tokenizer, reusing chunks that texts share.

A rolling hash over the bytes cuts every text into chunks of about
``CHUNK_BYTES``; equal passages are cut alike wherever they stand. The inside of
each distinct chunk is encoded once in a Python worker and reused. At every join
of two chunks the text is encoded again, outwards from the cut until both sides
agree with a piece boundary that the chunks fix themselves, so the ids are
exactly those of the whole text.

Documents stay where they are: no text is shuffled, and a hot source or a large
group of copies costs no more than its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.byte_hashes import LIMIT, SpanHashes
from lakeloom.llm.tables import text_slices
from lakeloom.llm.tokenizer_files import TokenizerFile, read_text_file, tokenizer_file
from lakeloom.llm.word_units import unit_starts

TRIGGER_BYTES = 24
CHUNK_BYTES = 1024
#: Ids of remembered chunks that a Python worker holds at most.
HELD_IDS = 8_000_000


class ChunkEncoder:
    """Encodes texts chunk by chunk, with the chunks met so far."""

    def __init__(self, tokenizer: TokenizerFile):
        self.tokenizer = tokenizer
        self.known: dict[int, np.ndarray] = {}
        self.held = 0

    def encode_texts(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        tokenizer = self.tokenizer
        whole = {i for i, text in enumerate(texts) if tokenizer.needs_library(text)}
        plain = [b"" if i in whole else text for i, text in enumerate(texts)]
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        text_ends = np.cumsum(sizes)
        text_starts = text_ends - sizes
        data = np.frombuffer(b"".join(plain), np.uint8)
        if len(data) > LIMIT:
            for text in texts:
                yield from self.encode_texts([text])
            return
        hashes = SpanHashes(data)
        rolling = hashes.windows(TRIGGER_BYTES)
        triggers = np.flatnonzero(rolling % np.uint64(CHUNK_BYTES) == 0) + TRIGGER_BYTES
        edges = np.unique(np.concatenate([triggers, text_starts, text_ends]))
        starts, stops = edges[:-1], edges[1:]
        units = np.append(unit_starts(data, text_starts), len(data))
        # Piece boundaries that the bytes of the chunk alone decide.
        first = np.searchsorted(units, starts + 1)
        last = np.maximum(np.searchsorted(units, stops - 2, side="right") - 1, first)
        keys = hashes.spans(starts, stops)
        _, leader = np.unique(keys, return_index=True)
        names = keys.tolist()
        fresh = [k for k in leader.tolist() if names[k] not in self.known]
        # Everything but the inside of a repeated chunk has to be encoded.
        change = np.zeros(len(units) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        inside = np.cumsum(change)[: len(units) - 1] > 0
        change[:] = 0
        np.add.at(change, first[fresh], 1)
        np.add.at(change, last[fresh], -1)
        needed = np.flatnonzero(~inside | (np.cumsum(change)[: len(units) - 1] > 0))
        ids, counts = tokenizer.table.ids_of(data, hashes, units[needed], units[needed + 1])
        # Position of each unit's first id, for units that were encoded.
        sizes_all = np.zeros(len(units), np.int64)
        sizes_all[needed] = counts
        before = np.concatenate([[0], np.cumsum(sizes_all)])
        for k in fresh:
            part = ids[before[first[k]] : before[last[k]]].copy()
            self.known[names[k]] = part
            self.held += len(part)
        chunk_from = np.searchsorted(starts, text_starts).tolist()
        chunk_to = np.searchsorted(starts, text_ends).tolist()
        unit_from = before[np.searchsorted(units, text_starts)].tolist()
        unit_to = before[np.searchsorted(units, text_ends)].tolist()
        first_id, last_id = before[first].tolist(), before[last].tolist()
        for i in range(len(texts)):
            if i in whole:
                yield tokenizer.encode_whole(texts[i])
                continue
            parts, at = [], unit_from[i]
            for k in range(chunk_from[i], chunk_to[i]):
                if first_id[k] > at:
                    parts.append(ids[at : first_id[k]])
                parts.append(self.known[names[k]])
                at = max(at, last_id[k])
            parts.append(ids[at : unit_to[i]])
            yield np.concatenate(parts)
        if self.held > HELD_IDS:
            self.known.clear()
            self.held = 0


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns ``doc_id``, ``n_tokens`` (long) and ``ids`` (binary: little-endian unsigned
    32-bit integers), and with ``decode`` also ``decoded``, the text that the ids stand
    for; one row per input row. A NULL or empty text has no ids and decodes to an
    empty text. Repeated rows are encoded alike; other columns are ignored.
    """
    definition = read_text_file(tokenizer_path)
    names = ["doc_id", "n_tokens", "ids", *["decoded"] * decode]
    types = [pa.int64(), pa.int64(), pa.binary(), *[pa.string()] * decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file(definition)
        encoder = ChunkEncoder(tokenizer)
        for keys, texts in text_slices(batches, "doc_id", "text"):
            ids = list(encoder.encode_texts(texts))
            columns = [keys, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids]]
            if decode:
                columns.append([tokenizer.decode(x) for x in ids])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
