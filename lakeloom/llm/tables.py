"""Small table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.workspace import new_lake_root

#: Most bytes of text that one task holds in working arrays at a time.
SLICE_BYTES = 1 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    Later reads start from the files, so a lost executor costs no earlier work.
    """
    path = new_lake_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterator[pa.RecordBatch], key: str, text: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and UTF-8 texts of the rows, in slices of about ``limit`` bytes.

    A text is never cut: one that is longer than the limit comes alone. NULL is
    an empty text.
    """
    keys: list = []
    texts: list[bytes] = []
    held = 0
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        for name, value in zip(batch.column(key).to_pylist(), column):
            data = value.as_py() or b""
            if texts and held + len(data) > limit:
                yield keys, texts
                keys, texts, held = [], [], 0
            keys.append(name)
            texts.append(data)
            held += len(data)
    if texts:
        yield keys, texts
