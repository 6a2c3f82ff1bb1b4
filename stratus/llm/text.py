"""Array views of text batches: bytes, words and word hashes of many documents at once.

Every function works on one chunk of documents, laid end to end in one byte array with
an offset per document, so that no Python loop runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def map_chunks(
    docs: DataFrame,
    columns: dict[str, str],
    function: Callable[[pa.RecordBatch], dict | pa.RecordBatch | None],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply `function` to chunks of about CHUNK_BYTES of text.

    `columns` maps the names that `function` reads to columns of `docs`; other columns
    are not read. A document longer than a chunk stands alone. `function` returns the
    columns of `schema` by name, or None for no rows.
    """
    selected = docs.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
    names = [field.split()[0] for field in _top_level_fields(schema)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, text):
                out = function(part)
                if isinstance(out, dict):
                    out = pa.RecordBatch.from_arrays([pa.array(out[n]) for n in names], names)
                if out is not None and out.num_rows:
                    yield out

    return selected.mapInArrow(run, schema)


def _top_level_fields(schema: str) -> list[str]:
    fields, depth, start = [], 0, 0
    for i, char in enumerate(schema):
        depth += (char == "<") - (char == ">")
        if char == "," and not depth:
            fields.append(schema[start:i].strip())
            start = i + 1
    return [*fields, schema[start:].strip()]


def split_batch(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about CHUNK_BYTES of the text column."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and len + 1 offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a chunk: byte ranges, and for each document the range of its words."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of True that stays within one document."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | first[:-1])), np.flatnonzero(inside & (~after | first[1:])) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> Words:
    start, end = runs(is_word[data], offsets)
    return Words(start, end, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    ones[1:] = _BASE
    up = np.multiply.accumulate(ones)
    ones[1:] = _BASE_INVERSE
    return up, np.multiply.accumulate(ones)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of value ranges: equal ranges get equal hashes wherever they lie."""
    if values.dtype == np.uint8:
        values = _byte_codes()[values]
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    length = (end - start).astype(np.uint64)
    return mix((sums[end] - sums[start]) * down[start] + length * np.uint64(0xD6E8FEB86659FD93))


def windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Start of every run of `size` consecutive items that lies within one document."""
    total = int(offsets[-1])
    if total < size:
        return np.zeros(0, np.int64)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(total)
    return np.flatnonzero(room >= size)


def covered(starts: np.ndarray, size: int | np.ndarray, total: int) -> np.ndarray:
    """Which of `total` items lie in a range that begins in `starts`."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of an item array over each document."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def int64(values: np.ndarray) -> np.ndarray:
    """Hashes as the signed integers that Spark stores."""
    return values.view(np.int64)
