"""Removal of repeated byte strings with a column-wise Burrows-Wheeler transform.

The contexts of shared anchors are the collection. They are aligned at their anchors and
read column by column: every round takes one symbol of each context and updates the order
of all contexts (by their text read backwards from that column), which is the positional
form of the transform, and the lengths of the matches between neighbours in that order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.repeats import Contexts, Repeats, removed_mask
from stratus.llm.text import per_document, text_bytes

LEAST_BYTES = 50
ANCHOR_BYTES = 16
_ABSENT = 256


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of values[first..last], both included, for many ranges."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    table, out = values, values[last]
    for k in range(int(level.max(initial=0)) + 1):
        own = np.flatnonzero(level == k) if k else slice(0, 0)
        out[own] = np.minimum(table[first[own]], table[last[own] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table
    return out


def lowest_by_columns(contexts: Contexts, window: int) -> np.ndarray:
    """The smallest document that has each window, windows in order of contexts and place."""
    sizes, count = np.diff(contexts.offsets), len(contexts.lead)
    shift = contexts.lead.max() - contexts.lead
    columns = np.full((int((shift + sizes).max()), count), _ABSENT, np.uint16)
    row = np.repeat(np.arange(count), sizes)
    columns[np.arange(len(row)) - contexts.offsets[row] + shift[row], row] = contexts.symbols
    first_window = np.concatenate(([0], np.cumsum(sizes - window + 1)))
    lowest = np.empty(first_window[-1], np.int64)

    order, common = np.arange(count), np.zeros(count, np.int32)
    for number, column in enumerate(columns):
        transform = column[order]
        moved = np.argsort(transform, kind="stable")
        symbol = transform[moved]
        alike = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] != _ABSENT)) + 1
        longer = np.zeros(count, np.int32)
        longer[alike] = 1 + _range_minima(common, moved[alike - 1] + 1, moved[alike])
        order, common = order[moved], longer
        begin = number - window + 1
        if begin >= 0:
            groups = np.flatnonzero(np.concatenate(([True], common[1:] < window)))
            least = np.minimum.reduceat(contexts.document[order], groups)
            least = np.repeat(least, np.diff(np.append(groups, count)))
            place = begin - shift[order]
            inside = (place >= 0) & (place + window <= sizes[order])
            lowest[first_window[order[inside]] + place[inside]] = least[inside]
    return lowest


def byte_digest(column: pa.Array, ranges: list[list[dict]]) -> dict:
    """Byte counts, and the SHA-256 of the bytes that stay."""
    data, offsets = text_bytes(column)
    removed = removed_mask(ranges, offsets)
    begins = removed & ~np.concatenate(([False], removed[:-1]))
    begins[offsets[:-1][offsets[:-1] < len(data)]] |= removed[offsets[:-1][offsets[:-1] < len(data)]]
    kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": per_document(removed, offsets),
        "n_spans": per_document(begins, offsets),
        "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
    }


REPEATED_BYTES = Repeats(
    window=LEAST_BYTES,
    anchor=ANCHOR_BYTES,
    symbols=text_bytes,
    lowest=lowest_by_columns,
    digest=byte_digest,
    columns="n_bytes long, n_removed long, n_spans long, kept_sha256 string",
)


def document_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings that earlier documents have."""
    return REPEATED_BYTES.find(spark.read.parquet(f"{sf_dir}/documents.parquet"))
