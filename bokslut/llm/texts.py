"""Helpers shared by the text operators: typed input columns, bounded batches, word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z only, byte by byte, so text in other alphabets stays as it is.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` (long) and ``text`` (a null text becomes empty).

    Other columns are left behind here, so none of them can clash with the
    columns an operator adds.
    """
    return df.select(df[id_col].cast("long").alias("doc_id"),
                     F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column's values in each take about ``max_bytes``.

    A value is never cut; one that is longer than the limit gets a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        col = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(col), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lower_words(text: str) -> list[bytes]:
    """Words between white space (space, tab to carriage return), A-Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "replace").translate(ASCII_LOWER).split()
