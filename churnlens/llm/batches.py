"""Helpers shared by the text operators: slices of Arrow batches, sampling, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from churnlens.session import store as store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def crc_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key's text, for reproducible splits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text each.

    A single longer text forms a slice of its own, so memory follows the
    longest text rather than the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the n + 1 offsets of its rows (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[int(offsets[0]):int(offsets[-1])], offsets - offsets[0]


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of a table with further columns, given by name and type."""
    return StructType([*df.schema.fields, *StructType.fromDDL(", ".join(f"{n} {k}" for n, k in added.items())).fields])


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The columns ``used``, with all others packed into one, and a function that restores them.

    Columns of the input can then not clash with those of an operator, whatever
    their names.  ``restore(result, *added)`` gives the original columns in
    their order, then the added ones.
    """
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*used, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")] if others else []))

    def restore(result: DataFrame, *added: str) -> DataFrame:
        own = [F.col(c) if c in used else F.col("other_columns").getField(c).alias(c) for c in docs.columns]
        return result.select(*own, *added)

    return packed, restore


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int) -> DataFrame:
    """Rows (text, label) to fit a classifier on, at most ``per_class`` of each of two classes, in a fixed order.

    The rows are those with the smallest hash of their id, so the choice does
    not depend on the layout of the tables.  Only ids travel before the choice
    is made; texts over ``max_chars`` are left out of the fit, which bounds
    what the rows take.
    """
    labelled = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
                .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for value in (0, 1):
        part = labelled.where(F.col("label") == value).orderBy(*order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    return (texts.join(F.broadcast(chosen), "doc_id")
            .orderBy(*order, F.xxhash64("text")).select("text", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> list:
    """The rows of ``labelled_texts``, brought to the driver."""
    return labelled_texts(docs, labels, label, per_class, max_chars).collect()
