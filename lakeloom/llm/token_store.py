"""Binary shards of token ids, with constant-time access by document key.

A store is a folder of

* ``ids-<shard>.bin`` - a header of 24 bytes (magic, bytes per id), then the ids of all documents of the shard as little-endian unsigned
  integers, in ascending key order, each document closed by ``end_id``;
* ``index-<part>.npz`` - a minimal perfect hash of the keys of one part. A key's
  hash leads to one slot, which holds a fingerprint of the key and the
  document's shard, offset and length. Levels of bits place the keys: a key that
  is alone at its position of a level stays there, the others go on to the next;
  the rank of its bit is its slot.

Shards are contiguous key ranges, so the largest structure in one task is one
shard's text or one part's keys. Files are written under another name and then
renamed: a repeated task replaces its own file by an equal one.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.byte_hashes import mixed
from lakeloom.llm.tables import text_slices, written
from lakeloom.llm.tokenizer_files import read_text_file, tokenizer_file

MAGIC = b"LLTOKENS"
HEADER_BYTES = 24
#: Keys of one index part, about.
PART_KEYS = 1_000_000
_LEVEL = np.uint64(0x9E3779B97F4A7C15)

ENTRY = "doc_id long, copy int, shard int, first long, n_tokens long"
ENTRY_NAMES = ["doc_id", "copy", "shard", "first", "n_tokens"]
ENTRY_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder, number of index parts and its entries."""

    folder: str
    parts: int
    entries: DataFrame


def _put(store: pafs.FileSystem, path: str, data: bytes) -> None:
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as file:
        file.write(data)
    store.move(draft, path)


def _shard_writer(folder: str, definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        tokenizer = tokenizer_file(definition)
        kind = np.dtype("<u2" if len(tokenizer.tokens) <= 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        path = f"{base}/ids-{shard:06d}.bin"
        draft = f"{path}.{uuid.uuid4().hex}"
        total, last, copy, file = 0, None, 0, None
        for keys, texts in text_slices(batches, "doc_id", "text"):
            if file is None:
                file = store.open_output_stream(draft)
                file.write(MAGIC + kind.itemsize.to_bytes(HEADER_BYTES - len(MAGIC), "little"))
            firsts, counts, copies = [], [], []
            for key, ids in zip(keys, tokenizer.encode_texts(texts)):
                copy = copy + 1 if key == last else 0
                last = key
                file.write(np.append(ids, end_id).astype(kind).tobytes())
                firsts.append(total)
                counts.append(len(ids) + 1)
                copies.append(copy)
                total += len(ids) + 1
            columns = [keys, copies, [shard] * len(keys), firsts, counts]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, ENTRY_TYPES)], names=ENTRY_NAMES)
        if file is not None:
            file.close()
            store.move(draft, path)

    return write


def key_hashes(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """One 64-bit number for each key; different keys have different numbers almost surely."""
    return mixed(mixed(doc_ids.astype(np.int64).view(np.uint64) + _LEVEL) + copies.astype(np.uint64) * _LEVEL)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit key hashes."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.offsets = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(hashes + np.uint64((level + 1) * int(_LEVEL) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        left = hashes
        while len(left):
            size = max(64, 2 * len(left))
            places = cls._places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1 where no level holds it."""
        slots = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for number, level in enumerate(self.levels):
            places = self._places(hashes[left], number, len(level))
            hit = level[places]
            slots[left[hit]] = self.offsets[number] + self.ranks[number][places[hit]]
            left = left[~hit]
        return slots


def _parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The rows of a task by index part, as arrays; a task holds whole parts."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held).to_pandas().sort_values("part", kind="stable")
    for part, own in rows.groupby("part"):
        yield int(part), {name: own[name].to_numpy() for name in own.columns}


def _index_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        for part, own in _parts_of(batches):
            hashes = key_hashes(own["doc_id"], own["copy"])
            index = PerfectHash.build(hashes)
            order = np.empty(len(hashes), np.int64)
            order[index.slots(hashes)] = np.arange(len(hashes))
            data = io.BytesIO()
            np.savez(
                data,
                fingerprint=(hashes[order] >> np.uint64(32)).astype(np.uint32),
                sizes=np.array([len(level) for level in index.levels]),
                **{name: own[name][order] for name in ("shard", "first", "n_tokens")},
                **{f"level{i}": np.packbits(level) for i, level in enumerate(index.levels)},
            )
            _put(store, f"{base}/index-{part:06d}.npz", data.getvalue())
            yield pa.record_batch([pa.array([part], pa.int32())], names=["part"])

    return write


def _index_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        for part, own in _parts_of(batches):
            with store.open_input_file(f"{base}/index-{part:06d}.npz") as file:
                index = np.load(io.BytesIO(file.read()))
            levels = [np.unpackbits(index[f"level{i}"], count=n).astype(bool) for i, n in enumerate(index["sizes"].tolist())]
            hashes = key_hashes(own["doc_id"], own["copy"])
            slots = PerfectHash(levels).slots(hashes)
            held = slots >= 0
            held[held] = index["fingerprint"][slots[held]] == (hashes[held] >> np.uint64(32)).astype(np.uint32)
            slots = slots[held]
            columns = [own["doc_id"][held], own["copy"][held], *(index[n][slots] for n in ("shard", "first", "n_tokens"))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, ENTRY_TYPES)], names=ENTRY_NAMES)

    return read


def _payload_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        shard, file, kind = None, None, None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ENTRY_NAMES]
            start, held = 0, []
            for row, (_, _, own, first, count) in enumerate(zip(*columns), 1):
                if own != shard:
                    shard, file = own, store.open_input_file(f"{base}/ids-{own:06d}.bin")
                    header = file.read(HEADER_BYTES)
                    if header[: len(MAGIC)] != MAGIC:
                        raise ValueError(f"shard {own} is not a token file")
                    kind = np.dtype(f"<u{int.from_bytes(header[len(MAGIC) :], 'little')}")
                file.seek(HEADER_BYTES + first * kind.itemsize)
                held.append(np.frombuffer(file.read(count * kind.itemsize), kind).astype("<u4").tobytes())
                if row == len(batch) or row - start == 1000:
                    own_columns = [pa.array(c[start:row], t) for c, t in zip(columns, ENTRY_TYPES)]
                    yield pa.record_batch([*own_columns, pa.array(held, pa.binary())], names=[*ENTRY_NAMES, "ids"])
                    start, held = row, []

    return read


def _with_part(keys: DataFrame, parts: int) -> DataFrame:
    return keys.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition("part")


def write_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> TokenStore:
    """Encode every whole text and write the store into a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text is stored as the end id alone. Rows that repeat a ``doc_id`` are
    all stored, side by side, and told apart by ``copy`` (from 0).
    """
    store, base = pafs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(_shard_writer(folder, read_text_file(tokenizer_path), end_id), ENTRY)
    entries = written(shards, "token-entries")
    parts = entries.count() // PART_KEYS + 1
    _with_part(entries, parts).mapInArrow(_index_writer(folder), "part int").count()
    return TokenStore(folder, parts, entries)


def find_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Shard, offset and length of each key (``doc_id``, ``copy``) through the index.

    Keys that the store lacks give no row.
    """
    return _with_part(keys.select("doc_id", "copy"), store.parts).mapInArrow(_index_reader(store.folder), ENTRY)


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Stored ids of each key, read from the shards.

    Returns ``doc_id``, ``copy``, ``start`` (ids of all documents before it in the
    store), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    totals = store.entries.groupBy("shard").agg(F.sum("n_tokens").alias("total")).orderBy("shard").collect()
    before, starts = 0, []
    for shard, total in totals:
        starts.append((shard, before))
        before += total
    offsets = keys.sparkSession.createDataFrame(starts, "shard int, before long")
    # Rows are small but lead to whole shards, so they are not packed into fewer tasks.
    found = find_documents(store, keys).repartition(max(1, len(totals)), "shard").sortWithinPartitions("shard", "first")
    rows = found.mapInArrow(_payload_reader(store.folder), f"{ENTRY}, ids binary")
    return rows.join(F.broadcast(offsets), "shard").select(
        "doc_id", "copy", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"
    )
